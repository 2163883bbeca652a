import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from creaseline.functions.dates import (
    season_covers_year,
    season_sort_year,
    season_start_year,
    valid_date,
)
from creaseline.functions.rates import Rate, rounded_ratio
from creaseline.functions.text import (
    WHITE_SPACE,
    is_blank,
    name_key,
    trimmed,
    venue_stem,
)
from creaseline.operators.reshape import create_literal_frame
from creaseline.schemas import BIGINT, TEXT, columns

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"

TEXT_CASES = {
    trimmed: {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        f"{ZERO_WIDTH_SPACE}a\x1f": f"{ZERO_WIDTH_SPACE}a\x1f",
        "": "",
        None: None,
    },
    is_blank: {
        "": True,
        WHITE_SPACE: True,
        " a": False,
        "~x": False,
        "é": False,
        ZERO_WIDTH_SPACE: False,
        None: None,
    },
    name_key: {
        "P.G.  Łukasz ": "pgłukasz",
        "O'Neil-É": "o'neil-é",
        f".{WHITE_SPACE}": "",
    },
    venue_stem: {
        "St. Øle's-Park 2, Northby, East": "stølespark2",
        ", Northby": "",
        "No ²": "no",
    },
    valid_date: {
        "2012-02-29": date(2012, 2, 29),
        "1500-01-01": date(1500, 1, 1),
        "2013-02-29": None,
        "2013-2-01": None,
        "2013-02-01 ": None,
        "2013-02-01\n": None,
        "2013-02-01T00": None,
        "0000-01-01": None,
        "": None,
    },
    season_start_year: {
        "2010/11": 2010,
        "20145": 2014,
        "201": None,
        "+201": None,
        "unknown": None,
    },
    season_sort_year: {"1999/00": 1999, "99x1": 99, "20145": 2014, "unknown": 0, "": 0},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_expression(spark, function):
    cases = TEXT_CASES[function]
    df = create_literal_frame(spark, [(text,) for text in cases], columns(text=TEXT))
    assert dict(df.select("text", function(F.col("text"))).collect()) == cases


def test_split_season_covers_both_years_including_century_boundary(spark):
    covered = [
        ("2004", 2004),
        ("2009/10", 2009),
        ("2009/10", 2010),
        ("1999/00", 2000),
        ("2009/12", 2012),
    ]
    not_covered = [
        ("2004", 2005),
        ("2009/10", 2011),
        ("1999/00", 1900),
        ("2009/12", 2010),
        ("2009/2010", 2009),
        ("x", 2009),
    ]
    df = create_literal_frame(
        spark, covered + not_covered, columns(season=TEXT, year=BIGINT)
    )
    assert (
        df.filter(season_covers_year(F.col("season"), F.col("year"))).collect()
        == covered
    )


def test_rounded_ratio_matches_exact_fractions_rounded_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [(247, 80), (-247, 80), (247, -80), (0, -3), (1, 0), (2**62, 2**61 + 1)]
    pairs += [
        (rng.randint(-999, 999), rng.choice([8, 80, 160, 400, 1200, 7]))
        for _ in range(2000)
    ]
    df = create_literal_frame(spark, pairs, columns(top=BIGINT, bottom=BIGINT))
    for numerator, denominator, rounded in df.withColumn(
        "rate", rounded_ratio(F.col("top"), F.col("bottom"), 6)
    ).collect():
        if denominator == 0:
            assert rounded is None
            continue
        exact = Fraction(6 * numerator, denominator)
        assert rounded == math.copysign(
            math.floor(abs(exact) * 100 + Fraction(1, 2)) / 100, exact
        )


def test_weighted_rate_is_ratio_of_sums_and_guarded_rate_requires_positive_denominator(
    spark,
):
    rate = Rate("runs", "balls", 100)
    df = create_literal_frame(
        spark, [(6, 1), (94, 201), (5, 0), (-5, -2)], columns(runs=BIGINT, balls=BIGINT)
    )
    assert df.agg(rate.weighted()).first()[0] == 50
    assert df.filter("balls <= 0").select(rate.exact(), rate.guarded()).collect() == [
        (None, None),
        (250, None),
    ]
