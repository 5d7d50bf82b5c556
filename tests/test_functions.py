"""Column functions: text, dates, numbers, exact rounding and record hashes."""

from decimal import Decimal

from pyspark.sql import functions as F

from pricetide.functions.dates import is_calendar_date, parse_ymd
from pricetide.functions.exact import pct_change, round_ratio
from pricetide.functions.hashing import record_hash
from pricetide.functions.text import clean_label, is_integer_text, is_number_text


def test_calendar_dates(spark):
    cases = {
        "2024-1-5": True, "2024-01-05": True, "2024-02-29": True, "2023-02-29": False,
        "2019-02-30": False, "2019-13-01": False, "19-01-01": False, "2019-001-01": False,
        " 2019-01-01": False, "0000-01-01": False, "abc": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.ok for r in df.select("d", is_calendar_date(F.col("d")).alias("ok")).collect()}
    assert got == cases
    parsed = df.where(F.col("d") == "2024-1-5").select(parse_ymd(F.col("d")).alias("p")).first().p
    assert str(parsed) == "2024-01-05"


def test_numbers(spark):
    nums = {"1.5": True, "100": True, "-2.5e3": True, ".5": True, "NaN": False, "Infinity": False,
            "abc": False, "": False, "1_0": False, "1d": False, "1e999": False, " 1.5": False}
    ints = {"2024": True, "+7": True, "2024.0": False, "x": False, "99999999999": False}
    df = spark.createDataFrame([(k,) for k in nums], "v string")
    assert {r.v: r.ok for r in df.select("v", is_number_text(F.col("v")).alias("ok")).collect()} == nums
    df = spark.createDataFrame([(k,) for k in ints], "v string")
    assert {r.v: r.ok for r in df.select("v", is_integer_text(F.col("v")).alias("ok")).collect()} == ints


def test_clean_label_strips_unicode_space(spark):
    df = spark.createDataFrame([("\t US \n",), (" index ",), (" Points ",)], "s string")
    assert [r.c for r in df.select(clean_label(F.col("s")).alias("c")).collect()] == ["us", "index", "points"]


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 0)], "n long, d long")
    got = [r.q for r in df.select(round_ratio(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [3, -3, 2, -2, None]


def test_pct_change_is_exact_decimal(spark):
    df = spark.createDataFrame(
        [(Decimal("160.0020"), Decimal("160.0000")), (Decimal("50"), Decimal("0")), (Decimal("0"), Decimal("160.002"))],
        "v decimal(12,4), b decimal(12,4)",
    )
    got = [r.p for r in df.select(pct_change(F.col("v"), F.col("b")).alias("p")).collect()]
    assert got == [Decimal("0.0013"), None, Decimal("-100.0000")]


def test_record_hash_matches_known_digests(spark):
    # The point below and its three versions are made up for the test.
    known = {
        100.0: "65bd373896578c572c4556ed474dc93375d5dbf48748ff675e21d7184744d958",
        101.5: "dde4011b8cb7ec0258e37c3be0b622565e390791ddd35bf443e0a44de8bdcaf8",
        100.00001: "a13c37cf99df67ae765669115a6fdd51a3be2b3d9dca9d1a45f203cb55fb38c0",
    }
    df = spark.createDataFrame([(v,) for v in known], "v double").withColumn("d", F.to_date(F.lit("2024-01-01")))
    h = record_hash(F.lit("bls"), F.lit("LONG.GOODS"), F.lit("invented_goods_index"), F.col("d"), F.col("v"))
    assert {r.v: r.h for r in df.select("v", h.alias("h")).collect()} == known


def test_long_and_decimal_paths_agree_with_fractions(spark):
    import random
    from fractions import Fraction

    from pricetide.functions.exact import pct_change_units, pct_change_units_long

    rng = random.Random(7)
    pairs = [(rng.randrange(0, 10**12), rng.randrange(0, 10**12)) for _ in range(3000)]
    pairs += [(10**12 - 1, 1), (1, 10**12 - 1), (0, 5), (5, 0), (1600020, 1600000)]
    df = spark.createDataFrame(pairs, "u long, b long")
    got = df.select(
        "u", "b",
        pct_change_units_long(F.col("u"), F.col("b")).alias("fast"),
        pct_change_units(F.col("u"), F.col("b")).cast("long").alias("exact"),
    ).collect()

    def expected(u, b):
        if b == 0:
            return None
        x = Fraction((u - b) * 10**6, b)
        q = abs(x.numerator) * 2 + x.denominator
        r = q // (2 * x.denominator)
        return r if x >= 0 else -r

    for r in got:
        e = expected(r.u, r.b)
        assert r.exact == e, (r.u, r.b)
        if e is not None and abs(e) < 10**12:
            assert r.fast == e, (r.u, r.b)
