"""Property checks of the text casts against Python's decimal rules."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.functions import null_missing, to_int_half_up, to_money
from paymart.schemas import MISSING_TOKENS

amounts = st.decimals(
    min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"),
    allow_nan=False, allow_infinity=False, places=6,
)


@settings(max_examples=1, deadline=None)
@given(st.lists(amounts, min_size=50, max_size=50))
def test_money_cast_matches_half_up_rounding(spark, values):
    texts = [format(v, "f") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_money("v")).collect()]
    want = [Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t in texts]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.decimals(min_value=-5000, max_value=5000, places=3, allow_nan=False), min_size=30, max_size=30))
def test_int_cast_rounds_half_away_from_zero(spark, values):
    texts = [format(v, "f") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_int_half_up("v")).collect()]
    want = [int(Decimal(t).quantize(Decimal("1"), rounding=ROUND_HALF_UP)) for t in texts]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=40, max_size=40))
def test_token_nulling_is_exact_and_case_sensitive(spark, words):
    words = words + list(MISSING_TOKENS) + ["na", " NA", "Null", "NONE"]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(null_missing("v")).collect()]
    want = [None if w in MISSING_TOKENS else w for w in words]
    assert got == want
