import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions import lending, scalar
from riskframe.functions.draws import random_uniform
from riskframe.functions.sql_text import literal, quote
from tests.rough_tables import EDGE_CASE_LEVELS


def collect_column_values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_sql_literals_round_trip_exactly(spark):
    values = [
        *EDGE_CASE_LEVELS,
        "",
        "--",
        None,
        True,
        -3,
        2**62,
        0.1,
        -1e-300,
        1e300,
        math.inf,
        -math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c d").selectExpr(quote("a.b`c d")).first()[0] == 0


def test_ratios_handle_zero_division_nulls_and_overflow(table):
    df = table(
        "a double, b double", [(50, 200), (50, 0), (0, 0), (None, 1), (1e300, 1e-300)]
    )
    assert collect_column_values(df, scalar.safe_divide(F.col("a"), F.col("b"))) == [
        0.25,
        0,
        0,
        0,
        0,
    ]
    assert collect_column_values(df, scalar.percent_of(F.col("a"), F.col("b")))[:4] == [
        25,
        None,
        None,
        None,
    ]


def test_replace_infinite_preserves_nulls(table):
    df = table("x double", [(math.inf,), (-math.inf,), (None,), (2,)])
    assert collect_column_values(df, scalar.replace_infinite(F.col("x"))) == [
        0,
        0,
        None,
        2,
    ]


def test_string_lookups_require_exact_match(table):
    df = table("x string", [("Y",), ("N",), ("y",), ("Y ",), (None,)])
    assert collect_column_values(
        df, scalar.map_values(F.col("x"), {"Y": 1, "N": 0})
    ) == [1, 0, None, None, None]
    assert collect_column_values(df, scalar.position_in(F.col("x"), ["N", "Y"])) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_deviation_from_mean_ignores_floating_point_error(table):
    df = table(
        "value double, mean double", [(0.1, (0.1 + 0.1 + 0.1) / 3), (1, 3), (None, 3)]
    )
    assert collect_column_values(
        df, scalar.deviation_from_mean(F.col("value"), F.col("mean"))
    ) == [0, -2, None]


def test_digamma_matches_harmonic_number_identity(spark):
    expected = np.r_[0, np.cumsum(1 / np.arange(1, 200))] - np.euler_gamma
    assert collect_column_values(
        spark.range(1, 201), scalar.digamma(F.col("id"))
    ) == pytest.approx(expected, abs=1e-10)


def test_random_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draws = (
        spark.range(20_000)
        .select(random_uniform(1, "id").alias("a"), random_uniform(2, "id").alias("b"))
        .toPandas()
    )
    assert 0 <= draws.a.min() and draws.a.max() < 1
    assert np.histogram(draws.a, 10)[0] == pytest.approx(2000, rel=0.1)
    assert abs(draws.a.corr(draws.b)) < 0.03


def test_affordability_features_handle_nulls_and_sentinel_values(table):
    df = table(
        "amt_income_total double, amt_credit double, amt_annuity double, days_employed long, days_birth long",
        [
            (200, 100, 10, -500, -10_000),
            (None, 1, 1, lending.DAYS_SENTINEL, -10_000),
            (0, 1, 1, -1, 0),
        ],
    )
    features = lending.affordability_features()
    assert df.withColumns(features).select(*features).collect() == [
        (1, 5, 5, 50),
        *[(0, None, None, None)] * 2,
    ]


def test_age_in_years_ignores_month_and_day(table):
    df = table(
        "born date, today date",
        [(datetime.date(2000, 12, 31), datetime.date(2001, 1, 1))],
    )
    ages = (
        age_fn(F.col("born"), F.col("today"))
        for age_fn in (lending.age_in_days, lending.age_in_years)
    )
    assert df.select(*ages).first() == (1, 1)


def test_refusal_reason_returns_first_match(table):
    df = table(
        "prediction int, flag_document_3 int, ext_source_1 double, ext_source_2 double, ext_source_3 double",
        [
            (1, 0, 0, 0, 0),
            (1, 1, None, 0, 0),
            (1, None, None, None, None),
            (0, 0, 0, 0, 0),
            (None, 0, 0, 0, 0),
        ],
    )
    decision = lending.loan_decision(F.col("prediction"))
    assert collect_column_values(df, decision) == [
        "refused",
        "refused",
        "refused",
        "granted",
        "unknown",
    ]
    assert collect_column_values(df, lending.refusal_reason(decision)) == [
        "flag_document_3",
        "ext_source_2",
        "other",
        None,
        None,
    ]
    assert collect_column_values(
        df, lending.loan_decision(F.col("prediction"), refuse_label=0)
    )[2:4] == ["granted", "refused"]


def test_decision_message_omits_null_fields(table):
    rows = [("refused", "other", 1234567.5), ("granted", None, None)]
    df = table("decision string, reason string, amount double", rows)
    assert collect_column_values(
        df, lending.decision_message(*map(F.col, df.columns))
    ) == [
        "Your request for 1234567.50 is refused. Main reason: other.",
        "Your request is granted.",
    ]
