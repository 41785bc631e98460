"""What changed in delays, and when: yearly effects per airport and lasting levels per route."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.functions.arithmetic import pct_half_up
from flightops.plans.aggregates import route_totals, sum_by
from flightops.schemas import ROUTE
from flightops.star import Star

#: What a further period costs when a route's months are cut into periods.
PERIOD_COST = 10.0


def delay_change_explained(star: Star) -> DataFrame:
    """Split each year's change in the network's delay rate among airports.

    ``rate_effect`` is what an airport's own rate contributed, ``mix_effect`` what its
    share of the traffic did; over all airports of a year both add up to the change. Two
    years are compared over the calendar months that both have. An airport without
    flights in one of them keeps the rate of the other.
    """
    known = star.flight_facts.where("flights > 0 and delayed is not null")
    monthly = sum_by(known, ["year", "month", "origin_id"], ["flights", "delayed"])
    months = known.select("year", "month").distinct()
    before = months.select((F.col("year") + 1).alias("year"), "month")
    common = F.broadcast(months.join(before, ["year", "month"], "left_semi"))  # a row per month of the calendar

    def side(rows: DataFrame, now: int) -> DataFrame:
        return rows.join(common, ["year", "month"]).withColumn("now", F.lit(now))

    both = side(monthly, 1).unionByName(side(monthly.withColumn("year", F.col("year") + 1), 0))
    sums = both.groupBy("year", "origin_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0)).alias(f"{prefix}{c}")
            for now, prefix in ((1, ""), (0, "prev_"))
            for c in ("flights", "delayed")
        ]
    )
    measures = ("flights", "delayed", "prev_flights", "prev_delayed")
    totals = sums.groupBy("year").agg(*[F.sum(c).alias(f"all_{c}") for c in measures])
    rates = sums.join(F.broadcast(totals), "year").selectExpr(
        "*",
        "flights / all_flights as share",
        "prev_flights / all_prev_flights as prev_share",
        "100 * if(flights > 0, delayed / flights, prev_delayed / prev_flights) as rate",
        "100 * if(prev_flights > 0, prev_delayed / prev_flights, delayed / flights) as prev_rate",
        "50 * (all_delayed / all_flights + all_prev_delayed / all_prev_flights) as network_rate",
    )
    return rates.selectExpr(
        "year",
        "origin_id",
        "flights",
        "prev_flights",
        "(share + prev_share) / 2 * (rate - prev_rate) as rate_effect",
        "(share - prev_share) * ((rate + prev_rate) / 2 - network_rate) as mix_effect",
    )


def period_starts(flights: np.ndarray, delayed: np.ndarray, months: np.ndarray, cost: float = PERIOD_COST) -> list[list[int]]:
    """Where the periods of the cheapest cut start, for many series at once.

    A row is a series of monthly sums of which the first ``months`` count. The cheapest cut
    of the first n months ends in a period that follows a cheapest cut of fewer months, so
    all are found from the shorter ones; every step handles all series together.
    """
    rows, width = flights.shape
    valid = np.arange(width)[None, :] < months[:, None]
    f, d = np.where(valid, flights, 0.0), np.where(valid, delayed, 0.0)
    squares = np.divide(d * d, f, out=np.zeros_like(f), where=f > 0)
    f_sum, d_sum, s_sum = (np.hstack((np.zeros((rows, 1)), np.cumsum(values, axis=1))) for values in (f, d, squares))
    rate = d_sum[:, -1] / np.maximum(f_sum[:, -1], 1)
    varies = (rate > 0) & (rate < 1)
    unit = np.where(varies, rate * (1 - rate), 1)
    best, came_from = np.zeros((rows, width + 1)), np.zeros((rows, width + 1), np.int64)
    for end in range(1, width + 1):
        n = f_sum[:, end, None] - f_sum[:, :end]
        spread = s_sum[:, end, None] - s_sum[:, :end] - (d_sum[:, end, None] - d_sum[:, :end]) ** 2 / np.maximum(n, 1)
        total = best[:, :end] + np.maximum(spread, 0) / unit[:, None] + cost
        came_from[:, end] = total.argmin(axis=1)
        best[:, end] = total[np.arange(rows), came_from[:, end]]
    starts = []
    for row in range(rows):
        cuts, end = [], int(months[row])
        while end and varies[row]:
            end = int(came_from[row, end])
            cuts.append(end)
        starts.append(cuts[::-1] or [0])
    return starts


def route_delay_levels(star: Star) -> DataFrame:
    """The periods of each route in which its delay rate kept one level.

    Months are cut so that the weighted squared distance of their rates from the period's
    rate, in units of chance variation, plus a fixed cost per period is lowest: a lasting
    change earns a period of its own, one bad month does not.
    """
    monthly = route_totals(star, extra_keys=["year", "month"], measures=["flights", "delayed"])
    known = monthly.where("flights > 0 and delayed is not null")
    series = F.array_sort(F.collect_list(F.struct("year", "month", "flights", "delayed"))).alias("series")
    routes = known.groupBy(*ROUTE).agg(series)
    schema = T.StructType([*routes.schema, T.StructField("starts", T.ArrayType(T.IntegerType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("series")
            months = np.asarray(lists.value_lengths()).astype(np.int64)
            row = np.repeat(np.arange(len(months)), months)
            place = np.arange(len(row)) - np.repeat(np.cumsum(months) - months, months)
            sums = np.zeros((2, len(months), months.max(initial=0)))
            for table, name in zip(sums, ("flights", "delayed"), strict=True):
                table[row, place] = np.asarray(lists.flatten().field(name))
            yield batch.append_column("starts", pa.array(period_starts(*sums, months), pa.list_(pa.int32())))

    ends = "coalesce(get(starts, i + 1), size(series))"
    parts = f"transform(starts, (s, i) -> slice(series, s + 1, {ends} - s))"
    periods = routes.mapInArrow(cut, schema).select(*ROUTE, F.explode(F.expr(parts)).alias("part"))
    total = "aggregate(part, 0L, (n, m) -> n + m.{0}) as {0}"
    levels = periods.selectExpr(
        *ROUTE,
        "part[0].year as year",
        "part[0].month as month",
        "cast(size(part) as long) as months",
        total.format("flights"),
        total.format("delayed"),
    )
    return levels.withColumn("delay_pct", pct_half_up("delayed", "flights", 2))
