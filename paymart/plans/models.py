"""The model chain from landed rows to marts, as lazily composed DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paymart.operators.enrich import int_payroll_enriched, payee_period_totals
from paymart.operators.marts import country_totals, payroll_summary
from paymart.operators.staging import stg_employees, stg_pay_periods, stg_transactions
from paymart.sources.catalog import DEFAULT_DATABASE, publish_table
from paymart.sources.landed import read_landed_tables


@dataclass
class Staged:
    """The three cleaned relations.

    Payments meet employees in a hash join: a task holds its share of the employees
    and streams the payments past them. A sort-merge join would sort all payments of
    a task first, and those of a very large payee share one task.
    """

    employees: DataFrame
    periods: DataFrame
    transactions: DataFrame

    def enriched(self, carry: Sequence[str] = ()) -> DataFrame:
        return int_payroll_enriched(self.transactions, self.employees.hint("shuffle_hash"), self.periods, carry)

    def payee_totals(self) -> DataFrame:
        return payee_period_totals(self.transactions, self.employees.hint("shuffle_hash"), self.periods)


def stage(raw: dict[str, DataFrame]) -> Staged:
    """Clean the three landed tables keyed employees, pay_periods, transactions."""
    return Staged(
        employees=stg_employees(raw["employees"]),
        periods=stg_pay_periods(raw["pay_periods"]),
        transactions=stg_transactions(raw["transactions"]),
    )


def stage_landed(spark: SparkSession, data_dir: str) -> Staged:
    return stage(read_landed_tables(spark, data_dir))


def by_month(enriched: DataFrame) -> DataFrame:
    """The enriched fact dealt into tasks by pay month, a large month into several.

    The join leaves all payments of an employee in one task. Writing sorts each task's
    rows, so a very large payee would need memory for all of them at once.
    """
    return enriched.hint("rebalance", "period_year", "period_month")


def store_enriched(staged: Staged, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the enriched fact once; both marts then read the stored table.

    A file holds few months and its rows are sorted by year, month and country, so
    the Parquet min/max statistics let filtered reads skip files and row groups.
    """
    ordered = by_month(staged.enriched()).sortWithinPartitions("period_year", "period_month", "country_code")
    return publish_table(ordered, "int_payroll_enriched", database)


def store_marts(enriched: DataFrame, database: str = DEFAULT_DATABASE) -> dict[str, DataFrame]:
    """Replace both mart tables from the stored enriched fact."""
    return {
        "payroll_summary": publish_table(payroll_summary(enriched), "payroll_summary", database),
        "country_totals": publish_table(country_totals(enriched), "country_totals", database),
    }
