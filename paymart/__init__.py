"""paymart: a Spark-native payroll warehouse.

Lands employee, pay-period and payment files, cleans them into typed
staging relations, joins them into one enriched payment fact, and
aggregates that into monthly and yearly marts with exact decimal totals.
Data-quality rules, pay derivations, incremental maintenance and
streaming variants are all plain DataFrame operators.
"""

__all__ = ["schemas"]
