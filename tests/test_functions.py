"""Check column expressions against exact arithmetic in Python."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reservelake.functions import measures, paths, times
from reservelake.functions.arithmetic import ceil_div, double_to_decimal
from tests.building import create_dataframe, results, values

CENT = Decimal("0.01")
MAX_AMOUNT = Decimal("9999999999999999.99")


def exact_ratio(margin, present_value):
    if margin is None or not present_value:
        return None
    ratio = Fraction(margin) / Fraction(present_value)
    basis_points = math.floor(abs(ratio) * 10_000 + Fraction(1, 2))
    return (
        Decimal(basis_points if ratio > 0 else -basis_points) / 10_000
        if basis_points < 10**8
        else None
    )


def test_rounded_ratio_is_exact_near_rounding_ties(spark):
    rng = random.Random(1)
    random_cents = [
        (rng.randint(-(10**9), 10**9), rng.randint(-(10**7), 10**7)) for _ in range(500)
    ]
    ties = [
        (sign * (2 * basis_points + 1), 20_000)
        for basis_points in range(50)
        for sign in (1, -1)
    ]
    near_ties = [(4 * 10**13, 8 * 10**17 + offset) for offset in (-1, 0, 1)]
    edge_cases = [
        (999_999_994, 100_000),
        (999_999_995, 100_000),
        (10**18 - 1, 1),
        (5, 0),
        (0, 0),
    ]
    pairs = [
        (a * CENT, b * CENT) for a, b in random_cents + ties + near_ties + edge_cases
    ]
    pairs += [(None, CENT), (CENT, None)]
    df = results(
        spark,
        *({"csm": margin, "pv": present_value} for margin, present_value in pairs),
    )

    actual = [row[0] for row in df.select(measures.rounded_csm_ratio()).collect()]

    assert actual == [exact_ratio(*pair) for pair in pairs]


@pytest.mark.parametrize("target", [DecimalType(18, 2), DecimalType(12, 8)], ids=str)
def test_double_to_decimal_uses_shortest_decimal_representation(spark, target):
    rng = random.Random(2)
    numbers = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 17), rng.randint(0, 10))
        for _ in range(5000)
    ]
    numbers += [
        2.675,
        -2.675,
        1.005,
        0.5e-8,
        -0.0,
        1e16,
        9999.999999995,
        9999.999999994,
        1e300,
    ]
    limit = 10 ** (target.precision - target.scale)

    def to_expected_decimal(number):
        if abs(number) >= limit:
            return None
        rounded = Decimal(repr(number)).quantize(
            Decimal(1).scaleb(-target.scale), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < limit else None

    special_values = [math.nan, math.inf, -math.inf, None]
    df = create_dataframe(
        spark, "x double", [(number,) for number in numbers + special_values]
    )
    actual = [row[0] for row in df.selectExpr(double_to_decimal("x", target)).collect()]

    assert actual == [*map(to_expected_decimal, numbers), *[None] * len(special_values)]


def test_net_liability_excludes_loss_component_and_does_not_overflow(spark):
    max_amounts = dict.fromkeys(("bel", "ra", "csm"), MAX_AMOUNT)
    df = results(spark, {"bel": 10, "csm": 1, "loss_component": 7}, {}, max_amounts)
    actual = values(df.select(measures.net_liability().alias("total")), "total")
    assert actual == [0, 11, 3 * MAX_AMOUNT]


def test_ceil_div_preserves_precision_for_large_integers(spark):
    assert spark.range(1).select(ceil_div(F.lit(2**60 + 1), 2)).first()[0] == 2**59 + 1


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_truncation_is_independent_of_session_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    # This timestamp falls in New York's daylight saving time gap.
    timestamp = datetime(2026, 3, 8, 2, 30, 15, 250_000)
    df = spark.range(1).select(times.timestamp_ntz_literal(timestamp).alias("t"))
    hour_start = times.truncate_to_hour("t")

    truncated_df = df.select(
        times.month_start("t"),
        hour_start,
        times.truncate_to_second("t"),
        times.seconds_between(hour_start, F.col("t")),
        times.epoch_minutes("t") % 1440,
    )

    assert tuple(truncated_df.first()) == (
        date(2026, 3, 1),
        datetime(2026, 3, 8, 2),
        timestamp.replace(microsecond=0),
        Decimal("1815.25"),
        150,
    )


def test_patterns_match_full_path_and_root_files_have_empty_folder_names(spark):
    file_paths = [
        "a/b/x.csv",
        "x.csv",
        "a/x.CSV",
        "a/x.csv.tmp",
        "a/_temporary/x.csv",
        "x.csv\n",
    ]
    df = create_dataframe(
        spark, "file_path string", [(path,) for path in file_paths]
    ).select(
        paths.path_matches(".*[.]csv"),
        paths.top_folder(),
        paths.parent_folder(),
        paths.is_hidden(),
    )
    assert [tuple(row) for row in df.collect()] == [
        (True, "a", "a/b", False),
        (True, "", "", False),
        (False, "a", "a", False),
        (False, "a", "a", False),
        (True, "a", "a/_temporary", True),
        (False, "", "", False),
    ]
