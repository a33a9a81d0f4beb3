"""Value lists and relation schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that count as missing when a landed file is read: the empty
# string plus the tokens a pandas CSV reader treats as NA by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The ten served countries, as the accepted values of country_code.
COUNTRY_CODES = ("NG", "US", "GB", "CA", "DE", "FR", "IN", "BR", "ZA", "AU")

# Currency label of each served country; anything else is labelled USD.
COUNTRY_CURRENCY = {
    "NG": "NGN",
    "US": "USD",
    "GB": "GBP",
    "CA": "CAD",
    "DE": "EUR",
    "FR": "EUR",
    "IN": "INR",
    "BR": "BRL",
    "ZA": "ZAR",
    "AU": "AUD",
}
DEFAULT_CURRENCY = "USD"

# Accepted payment statuses; only PROCESSED counts as successful.
PAYMENT_STATUSES = ("PROCESSED", "PENDING", "FAILED")
SUCCESS_STATUS = "PROCESSED"

# Files every landed delivery folder must hold, and the size gate in bytes.
LANDING_FILES = ("employees.csv", "pay_periods.csv", "transactions.csv")
MIN_LANDED_BYTES = 100

MONEY = T.DecimalType(12, 2)

RAW_EMPLOYEES = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "employee_id",
            "first_name",
            "last_name",
            "email",
            "country_code",
            "department",
            "hire_date",
            "salary_usd",
            "is_active",
            "created_at",
        )
    ]
    + [T.StructField("_loaded_at", T.TimestampNTZType())]
)

RAW_PAY_PERIODS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "period_id",
            "period_start",
            "period_end",
            "pay_date",
            "period_year",
            "period_month",
        )
    ]
    + [T.StructField("_loaded_at", T.TimestampNTZType())]
)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "transaction_id",
            "employee_id",
            "period_id",
            "gross_pay_usd",
            "deductions_usd",
            "net_pay_usd",
            "currency_code",
            "status",
            "processed_at",
        )
    ]
    + [T.StructField("_loaded_at", T.TimestampNTZType())]
)

RAW_SCHEMAS = {
    "employees": RAW_EMPLOYEES,
    "pay_periods": RAW_PAY_PERIODS,
    "transactions": RAW_TRANSACTIONS,
}

# Columns that a newly declared staging table doesn't type as text. A load
# replaces the declared columns by the delivered ones.
DECLARED_TYPES = {
    T.DateType(): ("hire_date", "period_start", "period_end", "pay_date"),
    MONEY: ("salary_usd", "gross_pay_usd", "deductions_usd", "net_pay_usd"),
    T.BooleanType(): ("is_active",),
    T.IntegerType(): ("period_year", "period_month"),
    T.TimestampNTZType(): ("created_at", "processed_at", "_loaded_at"),
}

STG_TRANSACTION_COLUMNS = (
    "transaction_id",
    "employee_id",
    "period_id",
    "gross_pay_usd",
    "deductions_usd",
    "net_pay_usd",
    "currency_code",
    "status",
    "processed_at",
    "_loaded_at",
)

STG_EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "country_code",
    "department",
    "hire_date",
    "salary_usd",
    "is_active",
    "created_at",
    "_loaded_at",
)

ENRICHED_COLUMNS = (
    "transaction_id",
    "employee_id",
    "full_name",
    "country_code",
    "department",
    "annual_salary_usd",
    "period_id",
    "period_year",
    "period_month",
    "pay_date",
    "gross_pay_usd",
    "deductions_usd",
    "net_pay_usd",
    "currency_code",
    "status",
    "processed_at",
    "is_successful",
)
