"""Column expressions used by the operators; all built-in Spark functions."""

from paymart.functions.cleaning import (
    bool_sql,
    date_sql,
    int_half_up_sql,
    missing_sql,
    money_sql,
    null_missing,
    null_missing_tokens,
    timestamp_ntz_sql,
    to_bool,
    to_date,
    to_int_half_up,
    to_money,
    to_timestamp_ntz,
)
from paymart.functions.payroll import (
    currency_of,
    is_successful,
    mean_half_up,
    round_cents_half_even,
)

__all__ = [
    "bool_sql",
    "date_sql",
    "int_half_up_sql",
    "missing_sql",
    "money_sql",
    "timestamp_ntz_sql",
    "currency_of",
    "is_successful",
    "mean_half_up",
    "null_missing",
    "null_missing_tokens",
    "round_cents_half_even",
    "to_bool",
    "to_date",
    "to_int_half_up",
    "to_money",
    "to_timestamp_ntz",
]
