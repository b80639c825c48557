"""Tests for label formatting and exact arithmetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from starmart.functions.exact import divide_half_even, mean_sort_key
from starmart.functions.labels import label, short_currency, whole_millions
from starmart.functions.pay import years_of_service
from tests.made_up import make_dataframe
from tests.support import rows


def apply_column_function(spark, dtype, func, values):
    return dict(
        make_dataframe(spark, f"x {dtype}", [(value,) for value in values])
        .select("x", func(col("x")))
        .collect()
    )


def test_label_only_trims_spaces_and_uppercases(spark):
    expected = {"  Parks ": "PARKS", "parks\t": "PARKS\t", "a  b": "A  B", None: None}
    expected |= {"façade": "FAÇADE", "maß": "MASS"}
    assert apply_column_function(spark, "string", label, expected) == expected


def test_short_currency(spark):
    expected = {
        0: "$0",
        999: "$999",
        999.5: "$1000",
        1000: "$1K",
        1500: "$2K",
        2500: "$2K",
        999999: "$1000K",
    }
    expected |= {
        1e6: "$1.0M",
        1.25e6: "$1.2M",
        22.9e9: "$22.9B",
        1.2e12: "$1200.0B",
        -5000: "$-5000",
        None: None,
    }
    assert apply_column_function(spark, "double", short_currency, expected) == expected


def test_short_currency_rounds_ties_like_python(spark):
    expected = {
        amount: f"${amount * 1e-6:.1f}M"
        for amount in range(1_050_000, 200_000_000, 100_000)
    }
    assert apply_column_function(spark, "double", short_currency, expected) == expected


def test_whole_millions(spark):
    expected = {
        0: "$0M",
        -3e6: "$0M",
        4e5: "$0M",
        1.5e6: "$2M",
        2.5e6: "$2M",
        1.2e9: "$1200M",
    }
    assert apply_column_function(spark, "double", whole_millions, expected) == expected


def test_mean_sort_key_is_exact_beyond_double_precision(spark):
    large_n = 10**12
    cases = [
        ("0.30", 3),
        ("0.10", 1),
        ("-0.10", 3),
        ("-0.10", 4),
        ("0", 5),
        ("9999999999999999.99", 1),
    ]
    cases += [
        ("9999999999999999.98", 1),
        (f"{50000 * large_n}.01", large_n),
        (f"{50000 * (large_n + 1)}.01", large_n + 1),
    ]
    df = make_dataframe(
        spark,
        "total decimal(38,2), n bigint",
        [(Decimal(total), n) for total, n in cases],
    )
    keyed_rows = rows(df.select("total", "n", mean_sort_key(df.total, df.n)))
    means = sorted((Fraction(total) / n, key) for total, n, key in keyed_rows)
    for (mean, key), (next_mean, next_key) in zip(means, means[1:]):
        assert key < next_key if mean < next_mean else key == next_key


def test_division_rounds_half_to_even(spark):
    rng = random.Random(0)
    cases = [
        (Decimal(rng.randrange(-999, 999)) / 100, rng.choice([1, 2, 3, 4, 8]))
        for _ in range(300)
    ]
    df = make_dataframe(
        spark, "total decimal(38,2), n bigint", [*cases, (Decimal(1), 0)]
    )
    for total, n, actual in rows(
        df.select("total", "n", divide_half_even(df.total, df.n, 2))
    ):
        assert actual == (float(round(Fraction(total) / n, 2)) if n else None)


def test_years_of_service_as_of_fiscal_year_end(spark):
    expected = {
        date(2012, 6, 30): 5,
        date(2012, 7, 1): 4,
        date(2017, 6, 30): 0,
        date(2017, 7, 1): None,
        None: None,
    }
    df = make_dataframe(
        spark,
        "agency_start_date date, fiscal_year int",
        [(start_date, 2017) for start_date in expected],
    )
    assert (
        dict(df.select("agency_start_date", years_of_service()).collect()) == expected
    )
