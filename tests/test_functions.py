from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesdock.functions.dates import date_key, iso_week, month_name, parse_date
from salesdock.functions.numbers import div_half_up, parse_money, parse_whole_int
from salesdock.functions.text import clean_text, clean_text_named


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_tokens_trim_and_blanks(spark):
    values = ["NA", " NA ", "\t Ana　", "nan", " nan ", "", "\xa0", "#N/A", "Lima\r", None, "a  b"]
    got = _one_col(spark, values, clean_text)
    assert got == [None, "NA", "Ana", None, None, None, None, None, "Lima", None, "a  b"]


def test_parse_money_cases(spark):
    values = ["$1,200.50", "12,50", "1.234,56", "-25", "1e3", "2.675", "0.125", "(5)", "free", "inf", "1_000", "1e20", " 15.99 ", "15,99", "TBD", ""]
    got = _one_col(spark, values, parse_money)
    expected = ["1200.50", "1250.00", "1.23", "-25.00", "1000.00", "2.68", "0.13", None, None, None, None, None, "15.99", "1599.00", None, None]
    assert [None if g is None else str(g) for g in got] == expected


def test_parse_whole_int(spark):
    values = ["2", " 2", "2.0", "12.0", "2.5", "two", "0", "-1", "0.0", "3000000000", None]
    assert _one_col(spark, values, parse_whole_int) == [2, 2, 2, 12, None, None, 0, -1, 0, None, None]


def test_parse_date_layouts(spark):
    values = {
        "2024-03-05": date(2024, 3, 5),
        "05/03/2024": date(2024, 3, 5),
        "03/04/2026": date(2026, 4, 3),
        "04/13/2026": date(2026, 4, 13),
        "2024/03/05": date(2024, 3, 5),
        "01-01-2027": date(2027, 1, 1),
        "2024-03-05T08:30:00": date(2024, 3, 5),
        "3/5/2024 10:07": date(2024, 3, 5),
        "01-13-2026": date(2026, 1, 13),
        "20260110": date(2026, 1, 10),
        "Mar 5, 2024": date(2024, 3, 5),
        "March 5, 2024": date(2024, 3, 5),
        "5 Mar 2024": date(2024, 3, 5),
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "31/02/2026": None,
        "1/2/26": None,
        "not a date": None,
    }
    got = _one_col(spark, list(values), parse_date)
    assert dict(zip(values, got)) == values


def test_calendar_parts(spark):
    df = spark.createDataFrame([(date(2024, 12, 30),), (date(2027, 1, 1),), (date(2025, 4, 13),)], "d date")
    rows = df.select(date_key("d"), iso_week("d"), month_name("d")).collect()
    assert [tuple(r) for r in rows] == [(20241230, 1, "December"), (20270101, 53, "January"), (20250413, 15, "April")]


def _half_up(n: Decimal, d: Decimal, places: int = 6) -> Decimal:
    return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP) if d else None


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False),
            st.integers(min_value=0, max_value=10**6),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_div_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(28,2), d bigint")
    got = [r[0] for r in df.select(div_half_up(F.col("n"), F.col("d"))).collect()]
    expected = [_half_up(Decimal(n), Decimal(d)) for n, d in pairs]
    assert got == expected


def test_div_half_up_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 100), (Decimal("-0.05"), 100), (Decimal("2.675"), 1)], "n decimal(28,3), d bigint")
    got = [str(r[0]) for r in df.select(div_half_up(F.col("n"), F.col("d"), scale=3, input_scale=3)).collect()]
    assert got == ["0.001", "-0.001", "2.675"]


def test_plain_values_read_as_any_other(spark):
    """Values in their usual spelling take a short way, which a character to trim or to drop must leave."""
    amounts = ["802.78", "-25", "25\n", "7.5\x85", "$9.99", "007.10", "123456789012.34", "1234567890123.4", "5.", "5\x01", None]
    expected = ["802.78", "-25.00", "25.00", "7.50", "9.99", "7.10", "123456789012.34", "1234567890123.40", "5.00", None, None]
    assert [None if g is None else str(g) for g in _one_col(spark, amounts, parse_money)] == expected
    numbers = ["7", "007", "7\n", "7\x85", "+7", "7\x01", "999999999", "2147483647", "2147483648"]
    assert _one_col(spark, numbers, parse_whole_int) == [7, 7, 7, 7, 7, None, 999999999, 2147483647, None]
    texts = ["a\nb", "é", "\x01a", "a\n", "Ana ", "-", "None", "nan", "nan\t", " "]
    named = spark.createDataFrame([(v,) for v in texts], "v string").select(clean_text_named("v"))
    assert [r[0] for r in named.collect()] == ["a\nb", "é", "\x01a", "a", "Ana", "-", None, None, None, None]
    assert _one_col(spark, texts, clean_text) == [r[0] for r in named.collect()]
