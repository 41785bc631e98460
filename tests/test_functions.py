"""Column expressions: exact half-up rounding, UTC calendar parts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from flightops.functions import pct_half_up, ratio_half_up, utc_date, utc_hour, utc_month, utc_year, whole_minutes_between


def _half_up(n: int, d: int, scale: int, factor: int) -> float:
    q = (Decimal(n) * factor / Decimal(d)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return float(q)


def test_rounding_matches_decimal_half_up(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**6), rng.choice([1, 2, 3, 7, 8, 200, 160, rng.randint(1, 10**6)])) for _ in range(3000)]
    pairs += [(201, 200), (23, 160), (1, 8), (-1, 8), (5, 0), (None, 4), (10**12, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio_half_up("n", "d", 2).alias("r2"), pct_half_up("n", "d", 4).alias("p4")).collect()
    for r in got:
        if r.d == 0 or r.n is None:
            assert r.r2 is None and r.p4 is None
        else:
            assert r.r2 == _half_up(r.n, r.d, 2, 1), (r.n, r.d)
            assert r.p4 == _half_up(r.n, r.d, 4, 100), (r.n, r.d)


def test_utc_parts_do_not_depend_on_session_zone(spark):
    stamps = [dt.datetime(2016, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2015, 3, 1, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date("ts"), utc_year("ts"), utc_month("ts"), utc_hour("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [(dt.date(2016, 12, 31), 2016, 12, 23), (dt.date(2015, 3, 1), 2015, 3, 0)]


def test_whole_minutes_round_down(spark):
    df = spark.createDataFrame([(0, 359), (0, -30), (0, 60), (0, None)], "a long, b long").select(
        F.timestamp_seconds("a").alias("a"), F.timestamp_seconds("b").alias("b")
    )
    assert [r[0] for r in df.select(whole_minutes_between("a", "b")).collect()] == [5, -1, 1, None]
