"""The raw feed: cleaning, quarantine, the fact build, month merges and the fact stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightops.plans import facts
from flightops.plans.merge import load_facts, merge_batch, read_facts
from flightops.schemas import FLIGHT_LEGS
from flightops.sources.files import read_table
from flightops.streaming.facts import read_feed_stream, read_stream_facts, start_flight_facts_stream
from tests.compare import assert_same_rows
from tests.conftest import folder


@pytest.fixture(scope="module")
def legs(spark):
    return read_table(spark, folder("odd"), "flight_legs")


def test_clean_and_quarantine_split_every_distinct_row_once(legs):
    distinct = legs.distinct().count()
    clean = facts.clean_legs(legs)
    quarantine = facts.quarantined_legs(legs)
    assert clean.count() + quarantine.count() == distinct
    assert clean.select("leg_id").subtract(quarantine.select("leg_id")).count() > 0
    reasons = {r[0] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"null_origin", "null_dest", "bad_status"}


def test_first_broken_rule_wins(spark):
    # Made-up feed rows, one per rule, plus a valid one; timestamps are arbitrary.
    ts = "2016-05-01 10:00:00"
    rows = [
        (1, None, None, "FLOWN"),
        (2, 10, None, "bogus"),
        (3, 10, 11, None),
        (4, 10, 11, " cancelled "),
    ]
    df = spark.createDataFrame(
        [(i, 1, "0001", o, d, None, None, None, None, s, None, None, None, None) for i, o, d, s in rows], FLIGHT_LEGS
    ).withColumn("scheduled_departure", F.to_timestamp(F.lit(ts))).withColumn("recorded_at", F.to_timestamp(F.lit(ts)))
    got = {r.leg_id: r.reject_reason for r in facts.quarantined_legs(df).collect()}
    assert got == {1: "null_origin", 2: "null_dest", 3: "bad_status"}
    clean = facts.clean_legs(df).collect()
    assert [(r.leg_id, r.status) for r in clean] == [(4, "CANCELLED")]


def test_fact_build_totals_agree_with_cancellation_records(legs):
    clean = facts.clean_legs(legs)
    built = facts.build_flight_facts(clean)
    totals = built.agg(F.sum("flights"), F.sum("cancelled")).first()
    assert totals[0] == clean.count()
    assert totals[1] == facts.cancellation_records(clean).count()


def test_delay_rounds_down_and_counts_only_late_flown_legs(spark):
    # Made-up legs: 5 min 59 s late (not delayed), 6 min late, 30 s early, cancelled.
    base = "2016-05-01 10:00:00"
    acts = [
        ("2016-05-01 10:05:59", "FLOWN"),
        ("2016-05-01 10:06:00", "FLOWN"),
        ("2016-05-01 09:59:30", "FLOWN"),
        (None, "CANCELLED"),
    ]
    df = spark.createDataFrame(
        [(i, 1, "0001", 10, 11, None, None, None, None, s, None, 100.0, None, None) for i, (_, s) in enumerate(acts)],
        FLIGHT_LEGS,
    )
    df = df.withColumn("scheduled_departure", F.to_timestamp(F.lit(base))).withColumn("recorded_at", F.col("scheduled_departure"))
    acts_df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(acts)], "leg_id long, a string")
    df = df.drop("actual_departure").join(acts_df, "leg_id").withColumn("actual_departure", F.to_timestamp("a")).drop("a")
    delays = sorted(r.delay_minutes if r.delay_minutes is not None else 999 for r in facts.clean_legs(df.select(*FLIGHT_LEGS.fieldNames())).collect())
    assert delays == [-1, 5, 6, 999]
    row = facts.build_flight_facts(facts.clean_legs(df.select(*FLIGHT_LEGS.fieldNames()))).first()
    assert (row.flights, row.delayed, row.cancelled, row.delay_minutes) == (4, 1, 1, 6)
    assert (row.scheduled_distance, row.flown_distance) == (400.0, 300.0)


@pytest.mark.parametrize("cutoff", ["2015-01-01T00:00:00Z", "2016-07-15T00:00:00Z", "2017-06-01T00:00:00Z", "2030-01-01T00:00:00Z"])
def test_month_merge_equals_full_build_and_is_idempotent(spark, legs, scratch, cutoff):
    target = os.path.join(scratch, "facts")
    before = F.col("recorded_at") < F.to_timestamp(F.lit(cutoff))
    load_facts(legs.where(before), target)
    batch = legs.where(~before)
    merge_batch(legs, batch, target)
    expected = facts.build_flight_facts(facts.clean_legs(legs)).collect()
    assert_same_rows(read_facts(spark, target).collect(), expected)
    merge_batch(legs, batch, target)
    assert_same_rows(read_facts(spark, target).collect(), expected)


def test_fact_stream_survives_restart_and_counts_copies_once(spark, legs, scratch):
    source = os.path.join(scratch, "feed")
    parts = legs.repartition(6).withColumn("_part", F.spark_partition_id())
    parts.write.partitionBy("_part").parquet(os.path.join(scratch, "parts"))
    files = []
    for root, _, names in os.walk(os.path.join(scratch, "parts")):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    files.sort()
    os.makedirs(source)
    for i, f in enumerate(files[:3]):
        os.link(f, os.path.join(source, f"part-{i:03d}.parquet"))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    start_flight_facts_stream(read_feed_stream(spark, source, max_files=1), state, checkpoint).awaitTermination()
    for i, f in enumerate(files[3:], start=3):
        os.link(f, os.path.join(source, f"part-{i:03d}.parquet"))
    start_flight_facts_stream(read_feed_stream(spark, source, max_files=2), state, checkpoint).awaitTermination()
    expected = facts.build_flight_facts(facts.clean_legs(legs)).collect()
    assert_same_rows(read_stream_facts(spark, state).collect(), expected)


def test_fact_stream_batch_replay_changes_nothing(spark, legs, scratch):
    from flightops.streaming.facts import _upsert_batch

    state = os.path.join(scratch, "state")
    apply = _upsert_batch(spark, state, broadcast_rows=1_000_000)
    first, second = legs.randomSplit([0.5, 0.5], seed=3)
    apply(first, 0)
    apply(second, 1)
    expected = facts.build_flight_facts(facts.clean_legs(legs)).collect()
    assert_same_rows(read_stream_facts(spark, state).collect(), expected)
    apply(second, 1)
    assert_same_rows(read_stream_facts(spark, state).collect(), expected)
    apply(legs.limit(0), 2)
    assert_same_rows(read_stream_facts(spark, state).collect(), expected)


def test_cancellation_streaks_on_built_legs(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from flightops.plans.legs import route_cancellation_streaks
    from tests.edge_star import edge_star

    # Made-up legs on Aville -> Btown: Jan 30-Feb 1 fully cancelled (a run across a
    # month end), Feb 2 partly flown, Feb 4-5 cancelled, Feb 6 nothing scheduled,
    # Feb 7 cancelled; plus one unknown destination that must not count.
    days = {
        "2016-01-30": ["CANCELLED"],
        "2016-01-31": ["CANCELLED", "CANCELLED"],
        "2016-02-01": ["CANCELLED"],
        "2016-02-02": ["CANCELLED", "FLOWN"],
        "2016-02-04": ["CANCELLED"],
        "2016-02-05": ["CANCELLED"],
        "2016-02-07": ["CANCELLED"],
    }
    rows, leg = [], 0
    for day, statuses in days.items():
        for status in statuses:
            leg += 1
            rows.append((leg, 1, "0001", 1, 2, None, None, None, None, status, None, 100.0, None, None, day))
    rows.append((999, 1, "0001", 1, 99, None, None, None, None, "CANCELLED", None, 100.0, None, None, "2016-03-01"))
    schema = T.StructType([*FLIGHT_LEGS.fields, T.StructField("day", T.StringType())])
    noon = F.to_timestamp(F.concat("day", F.lit(" 12:00:00")))
    df = spark.createDataFrame(rows, schema).withColumn("scheduled_departure", noon)
    df = df.withColumn("recorded_at", F.col("scheduled_departure")).drop("day")
    got = [tuple(r) for r in route_cancellation_streaks(facts.clean_legs(df), edge_star(spark)).collect()]
    assert got == [("Aville", "X", "Btown", "X", 3, dt.date(2016, 1, 30), 6)]
