import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.functions import dates, numbers, text
from tallyloom.session import session_settings
from tests.support import make_df


def evaluate_column(spark, data_type, values, column):
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return (
        df.orderBy("position")
        .select(column.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def check_cases(spark, data_type, cases, column):
    assert (
        dict(zip(cases, evaluate_column(spark, data_type, cases, column), strict=True))
        == cases
    )


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


@pytest.mark.parametrize("scale", [0, 1, 2, 3])
def test_ratio_is_exact_near_rounding_midpoints(spark, scale):
    rng = random.Random(scale)
    pairs = []
    for _ in range(200):
        factor = rng.randrange(1, 10 ** rng.randrange(1, 13))
        midpoint = (2 * rng.randrange(-500, 500) + 1) * factor
        pairs += [
            (midpoint + offset, rng.choice([-2, 2]) * factor * 10**scale)
            for offset in (-1, 0, 1)
        ]
    df = make_df(spark, "a bigint, b bigint", pairs)
    dec_ratio = numbers.ratio(
        "CAST(a AS decimal(38,2))", "CAST(b AS decimal(38,2))", scale
    )
    for a, b, from_integers, from_decimals in df.select(
        "a", "b", numbers.ratio("a", "b", scale), dec_ratio
    ).collect():
        assert (
            from_integers
            == from_decimals
            == round_half_away_from_zero(Fraction(a, b), scale)
        )


def test_row_ratio_is_exact_for_largest_divisors(spark):
    pairs = [
        (str(Decimal((n + offset) // 2).scaleb(-2)), n)
        for n in (2**31 - 1, 2**31 - 2, 8)
        for offset in (-1, 0, 1)
    ]
    df = make_df(spark, "a decimal(14,2), b int", pairs)
    for a, b, result in df.select("a", "b", numbers.row_ratio("a", "b")).collect():
        assert result == round_half_away_from_zero(Fraction(a) / b, 2)


def test_zero_or_null_divisor_returns_null(spark):
    check_cases(
        spark,
        "int",
        {0: None, None: None, 8: Decimal("12.50")},
        numbers.percentage("1", "value"),
    )


def test_mean_of_ratios_rounds_correctly_with_repeating_decimals(spark):
    df = make_df(spark, "a int, b int", [(1, 3), (1, 3), (1, 3), (1, 10), (5, 0)])
    assert df.agg(numbers.mean_of_ratios("a", "b")).first()[0] == Decimal("0.28")


@given(st.lists(st.text("0123456789, x\n-٣", max_size=25), min_size=20))
def test_parse_id_list_matches_python_split(spark, texts):
    token_lists = [value.replace(" ", "").split(",") for value in texts]
    expected = [
        [int(t) for t in tokens if t.isascii() and t.isdigit() and len(t) < 10]
        for tokens in token_lists
    ]
    assert (
        evaluate_column(spark, "string", texts, text.parse_id_list("value")) == expected
    )


def test_null_placeholders_are_matched_exactly(spark):
    cases = {
        None: None,
        "": None,
        "  ": None,
        "null": None,
        "NaN": None,
        "NULL": "NULL",
        " null": " null",
        "\t": "\t",
    }
    check_cases(spark, "string", cases, text.null_if_blank("value"))


def test_numeric_parsers_strip_units(spark):
    distances = {"6.1 KM": Decimal("6.1"), "7,5 km": 75, ".8km": Decimal("0.8")}
    distances |= dict.fromkeys(["1.2.5", "n/a", "9" * 16])
    check_cases(
        spark, "string", distances, text.parse_decimal("value", "decimal(18,3)")
    )
    check_cases(
        spark,
        "string",
        {"14 mins": 14, "1h 05": 105, "": None, "9" * 10: None},
        text.parse_int("value"),
    )


def test_parse_short_date_requires_exact_format_and_valid_date(spark):
    valid_cases = {
        "9/9/20": date(2020, 9, 9),
        "01/02/99": date(2099, 2, 1),
        "29/2/00": date(2000, 2, 29),
    }
    invalid_cases = dict.fromkeys(
        ["29/2/19", "1/1/2020", "1/1/20 ", "1/1/20\n", "001/1/20", "", None]
    )
    check_cases(
        spark, "string", valid_cases | invalid_cases, dates.parse_short_date("value")
    )


def test_week_numbers_start_on_january_first(spark):
    cases = {"2021-01-01": 1, "2021-01-07": 1, "2021-01-08": 2, "2021-12-31": 53}
    check_cases(spark, "date", cases, dates.simple_week_number("value"))


def test_weeks_can_start_on_any_day(spark):
    cases = {
        "2021-01-01": date(2021, 1, 1),
        "2021-01-07": date(2021, 1, 1),
        "2021-01-08": date(2021, 1, 8),
    }
    check_cases(spark, "date", cases, dates.week_start("value", "Friday"))


def test_monthly_dates_do_not_drift_after_short_month(spark):
    cases = {
        "2020-03-31": [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)],
        "2020-01-30": None,
    }
    check_cases(spark, "date", cases, dates.monthly_dates("DATE '2020-01-31'", "value"))


def test_timestamp_functions_ignore_dst_gap(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        dst_gap_cases = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2)}
        check_cases(spark, "timestamp_ntz", dst_gap_cases, dates.hour_start("value"))
        since_midnight = dates.seconds_between(
            dates.day_start(date(2021, 3, 14)), "value"
        )
        check_cases(
            spark,
            "timestamp_ntz",
            {"2021-03-14 04:00:00.5": Decimal("14400.5")},
            since_midnight,
        )
