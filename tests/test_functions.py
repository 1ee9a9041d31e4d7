import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.functions import dates, numbers, risk, text
from lanewatch.functions.sql import literal

INF, NAN = math.inf, math.nan


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Check a SQL expression on column x against {input: expected}, in ANSI and legacy modes."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_expr_results(sql_expr: str, cases: dict) -> None:
        df = session.createDataFrame(
            pa.table({"i": range(len(cases)), "x": list(cases)})
        )
        # Force a shuffle so the expression runs as generated code instead of being constant-folded.
        results = (
            df.repartition(1).selectExpr("i", f"{sql_expr} AS y").toArrow().sort_by("i")
        )
        assert dict(zip(cases, results["y"].to_pylist())) == cases

    return assert_expr_results


def test_parse_export_time_accepts_only_valid_calendar_dates(check):
    cases = {}
    for year in (1, 4, 1600, 1900, 2000, 2023, 2024, 2100, 9996, 9999):
        for month in range(14):
            for day in range(33):
                try:
                    expected = dt.datetime(year, month, day, 7, 5)
                except ValueError:
                    expected = None
                cases[f"{month}/{day}/{year:04} 7:05"] = expected
                cases[f"{month:02}/{day:02}/{year:04} 07:05"] = expected
    check(dates.parse_export_time("x"), cases)


def test_parse_export_time_rejects_malformed_timestamps(check):
    invalid_inputs = [
        "1/5/2024 24:00",
        "1/5/2024 9:60",
        "1/5/2024 9:5",
        "1/5/24 9:05",
        "1/5/0000 9:05",
        "1/5/2024",
    ]
    invalid_inputs += [
        "1/5/2024 9:05:00",
        " 1/5/2024 9:05",
        "1/5/2024 9:05\n",
        "1/5/2024  9:05",
        "",
        None,
    ]
    valid_cases = {
        "3/10/2024 2:30": dt.datetime(2024, 3, 10, 2, 30),
        "1/5/2024 23:59": dt.datetime(2024, 1, 5, 23, 59),
    }
    check(dates.parse_export_time("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_staged_date_is_strict(check):
    invalid_inputs = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 00:00:00",
        " 2024-01-05",
        "0000-01-01",
        "NaT",
        None,
    ]
    check(
        dates.parse_staged_date("x"),
        {"2024-02-29": dt.date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_parse_double_accepts_only_finite_numeric_strings(check):
    invalid_inputs = [
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "1 2",
        "\t1",
        "-",
        ".",
        "e5",
        "",
        None,
    ]
    check(
        numbers.parse_double("x"),
        {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5, "1E2": 100}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_integer_requires_integral_value_in_range(check):
    valid_cases = {
        "12": 12,
        " 12.00 ": 12,
        "1.2e1": 12,
        "-0": 0,
        ".0": 0,
        "0e999": 0,
        "0" * 30 + "7": 7,
    }
    valid_cases |= {
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9.007199254740993e15": 2**53 + 1,
    }
    invalid_inputs = [
        "12.5",
        "1e-1",
        "1e-30",
        "1." + "0" * 30 + "1",
        "9223372036854775808",
        "1e19",
        "inf",
        "x",
        None,
    ]
    check(numbers.parse_integer("x"), valid_cases | dict.fromkeys(invalid_inputs))
    check(
        numbers.parse_integer("x", "INT"),
        {"2147483647": 2**31 - 1, "2147483648": None, "3e9": None},
    )


def test_coerce_integer_truncates_and_defaults_invalid_input_to_zero(check):
    invalid_cases = dict.fromkeys([None, "", "nan", "inf", "-inf", "3 days", "1,5"], 0)
    cases = {
        "3.7": 3,
        " -3.7 ": -3,
        "-.5": 0,
        "1e2": 100,
        "0." + "9" * 50: 0,
        "1e-999999999": 0,
    }
    boundary_cases = {
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "1e30": None,
    }
    check(numbers.coerce_integer("x"), cases | invalid_cases | boundary_cases)
    check(
        numbers.coerce_integer("x", "INT", 2),
        {"99.9": 99, "-99": -99, "007": 7, "100": None, "1e2": None} | invalid_cases,
    )


def test_coerce_decimal_rounds_exact_value_half_away_from_zero(check):
    cases = {
        "-1.005": "-1.01",
        "1.005": "1.01",
        " 0.125 ": "0.13",
        "1.0049999999999999999999": "1.00",
    }
    cases |= {
        "5e-3": "0.01",
        "99999999.994": "99999999.99",
        "0e999": "0",
        "tbd": "0",
        None: "0",
    }
    overflow_cases = dict.fromkeys(["99999999.995", "1e400", "inf", "-inf"])
    check(
        numbers.coerce_decimal("x", "DECIMAL(10, 2)"),
        {k: Decimal(v) for k, v in cases.items()} | overflow_cases,
    )


def test_coerce_double(check):
    check(
        numbers.coerce_double("x"),
        {"1.5": 1.5, "x": 0, "nan": 0, None: 0, "inf": None, "1e999": None},
    )


def test_numeric_coercion_matches_string_coercion(check):
    check(
        numbers.coerce_numeric_to_integer("x"),
        {2.5: 2, -3.7: -3, NAN: 0, INF: 0, None: 0, 9.3e18: None, 1e30: None},
    )
    check(
        numbers.coerce_numeric_to_integer("x", "INT", 1),
        {9: 9, -9: -9, 10: None, None: 0},
    )
    check(
        numbers.coerce_numeric_to_fractional("x", "DECIMAL(10, 2)"),
        {-1.005: Decimal("-1.01"), NAN: 0, INF: None, 1e8: None},
    )


def test_round_metric_matches_numpy(check):
    values = np.arange(-3000, 3000) / 1000
    check(
        numbers.round_metric("x"), dict(zip(values.tolist(), values.round(2).tolist()))
    )


def test_text_is_truncated_by_code_points_without_trimming(check):
    check(
        text.truncate_or_null("x", 3),
        {"📦é📦x": "📦é📦", " a ": " a ", " ": " ", "": None, None: None},
    )


def test_null_if_marker_requires_exact_match(check):
    unchanged_cases = {value: value for value in (" NA", "na", "none", "0")}
    check(
        text.null_if_marker("x"), dict.fromkeys(text.MISSING_MARKERS) | unchanged_cases
    )


def test_risk_tier_thresholds_are_exclusive(check):
    expected_tiers = {
        -0.151: "HIGH",
        -0.15: "MEDIUM",
        -0.081: "MEDIUM",
        -0.08: "LOW",
        -1e-17: "LOW",
        0.0: "NORMAL",
    }
    check(risk.risk_level("x"), expected_tiers)
    check(risk.is_anomaly("x"), {-1e-17: 1, 0.0: 0})


@pytest.mark.parametrize(
    "value",
    [
        "it's a \\ test",
        0.1 + 0.2,
        -INF,
        -(2**63),
        dt.date(1, 1, 1),
        dt.datetime(2024, 3, 10, 2, 30),
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)} AS x").toArrow()["x"].to_pylist() == [
        value
    ]
