"""Learned models on the clean feed: cancellation risk and departure delay.

Only what is known when a flight is scheduled feeds the models: carrier, flight
number, airports, scheduled times and distance. Categorical keys are turned into
smoothed target statistics learned from the training months only (a per-key
groupBy joined back to the rows, so it distributes like any aggregation), then a
Spark ML regression combines them. Rows from the training period never see
statistics of later months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.time import utc_date, utc_hour, utc_month
from flightops.operators.materialize import Scratch, materialize
from flightops.plans.facts import CANCELLED, FLOWN

# First scheduled departure scored rather than learned from (UTC).
DEFAULT_CUTOFF = datetime(2017, 1, 1, tzinfo=timezone.utc)

# Groupings whose history predicts a flight: airport and calendar month (seasonal
# closures), carrier and flight number (a schedule recurs), airports, hour, weekday.
FEATURE_KEYS: tuple[tuple[str, ...], ...] = (
    ("origin_id", "month_of_year"),
    ("dest_id", "month_of_year"),
    ("carrier_id",),
    ("carrier_id", "flight_number"),
    ("origin_id",),
    ("dest_id",),
    ("origin_id", "dest_id"),
    ("hour",),
    ("weekday",),
)

KEY_COLUMNS = tuple(sorted({column for keys in FEATURE_KEYS for column in keys}))

# Raw feed columns the models read beyond the clean legs.
RAW_FEATURES = ("flight_number",)

# Pseudo-count pulling a key's statistic towards the overall one.
SMOOTHING = 20.0
# Folds for the out-of-fold statistics of the training rows.
FOLDS = 5
# Optimiser iterations of the logistic model; a dozen features converge well within this.
# The delay model solves its least-squares problem directly in one pass over the data.
MAX_ITERATIONS = 40
# The smallest statistics tables, up to this many keys in all, are broadcast to the rows they
# annotate. A key takes about 200 bytes, so they stay below 200 MB together.
STATS_BROADCAST_ROWS = 1_000_000


def schedule_features(legs: DataFrame) -> DataFrame:
    """Add the calendar keys known at scheduling time."""
    return legs.withColumns(
        {
            "month_of_year": utc_month("scheduled_departure"),
            "hour": utc_hour("scheduled_departure"),
            "weekday": F.dayofweek(utc_date("scheduled_departure")),
            "log_distance": F.log1p(F.coalesce(F.col("distance_km"), F.lit(0.0))),
        }
    )


def _feature_name(keys: Sequence[str]) -> str:
    return "te_" + "_".join(keys)


@dataclass(frozen=True)
class Encoding:
    """Per-key features learned from the training rows, and the feature of unseen keys.

    Each table holds ``_means`` per key: one feature for each fold, learned without the rows
    of that fold, and last the one learned from all rows. Tables to shuffle for come first.
    """

    unseen: Column
    tables: tuple[tuple[tuple[str, ...], DataFrame], ...]


def learn_encoding(train: DataFrame, target: str, scratch: Scratch, transform=None) -> Encoding:
    """The smoothed mean of ``target`` per key of ``FEATURE_KEYS``, overall and without each fold.

    ``transform`` maps the smoothed mean to the feature (e.g. log-odds).

    One pass over the rows aggregates all keys as grouping sets, and the result is
    written once. One more small job counts the keys of each table; the smallest are
    broadcast, so the rows they annotate are not shuffled for them. For larger ones the
    rows are shuffled but not sorted, as each task's share of the keys fits its memory.
    """
    y, own = F.col(target), [F.col("_fold") == fold for fold in range(FOLDS)]
    statistics = scratch.keep(
        train.withColumn("_fold", _fold())
        .groupingSets([list(keys) for keys in FEATURE_KEYS], *KEY_COLUMNS)
        .agg(
            F.grouping_id().alias("_set"),
            F.sum(y).alias("_sum"),
            F.count(y).alias("_count"),
            F.array(*[F.sum(F.when(mine, y).otherwise(0.0)) for mine in own]).alias("_fold_sums"),
            F.array(*[F.count(F.when(mine, y)) for mine in own]).alias("_fold_counts"),
        )
    )
    sizes = statistics.groupBy("_set").agg(F.count(F.lit(1)).alias("keys"), F.sum("_sum") / F.sum("_count"))
    known = {number: (keys, mean) for number, keys, mean in sizes.collect()}
    prior = next((mean for _, mean in known.values()), 0.0)

    def feature(total: Column, count: Column) -> Column:
        smoothed = (total + SMOOTHING * prior) / (count + SMOOTHING)
        return transform(smoothed) if transform else smoothed

    total, count = F.col("_sum"), F.col("_count")
    without = [feature(total - F.get("_fold_sums", F.lit(i)), count - F.get("_fold_counts", F.lit(i))) for i in range(FOLDS)]
    means = F.array(*without, feature(total, count)).alias("_means")
    # Spark numbers a grouping set by the columns that it leaves out, the last one being 1.
    numbers = {
        keys: sum(1 << place for place, column in enumerate(reversed(KEY_COLUMNS)) if column not in keys)
        for keys in FEATURE_KEYS
    }
    size = {keys: known.get(number, (0, None))[0] for keys, number in numbers.items()}
    small, large, so_far = [], [], 0
    for keys in sorted(FEATURE_KEYS, key=size.get):
        table = statistics.where(F.col("_set") == numbers[keys]).select(*keys, means)
        so_far += size[keys]
        if so_far <= STATS_BROADCAST_ROWS:
            small.append((keys, F.broadcast(table)))
        else:
            large.append((keys, table.hint("shuffle_hash")))
    return Encoding(feature(F.lit(0.0), F.lit(0)), (*large, *small))


def apply_encoding(encoding: Encoding, rows: DataFrame, out_of_fold: bool = False) -> tuple[DataFrame, list[str]]:
    """Add one feature per key: the smoothed mean of the target over the training rows
    sharing the key (the overall mean for unseen keys).

    With ``out_of_fold`` (for the training rows themselves) a row's statistic leaves
    out the rows of its own fold, so a model cannot learn from a row's own label.
    """
    out = rows.withColumn("_place", _fold() if out_of_fold else F.lit(FOLDS))
    for keys, means in encoding.tables:
        feature = F.coalesce(F.get("_means", F.col("_place")), encoding.unseen)
        out = out.join(means, list(keys), "left").withColumn(_feature_name(keys), feature).drop("_means")
    return out.drop("_place"), [_feature_name(keys) for keys in FEATURE_KEYS]


def _fold() -> Column:
    return F.pmod(F.xxhash64("leg_id"), F.lit(FOLDS)).cast("int")


def _log_odds(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (F.lit(1.0) - q))


def _predict(
    clean: DataFrame, cutoff: datetime, label: Column, estimator: Estimator, prediction: Column, transform=None
) -> DataFrame:
    """``leg_id`` and ``prediction`` for the legs from ``cutoff`` on, learned from earlier ones with a ``label``.

    The feature vectors of the training legs are written once, so that the estimator's
    passes over them do not repeat the joins. Only the result stays.
    """
    with Scratch(clean.sparkSession) as scratch:
        features = ("leg_id", "scheduled_departure", *KEY_COLUMNS, "log_distance")
        legs = scratch.keep(schedule_features(clean).select(*features, label.cast("double").alias("label")))
        before = F.col("scheduled_departure") < F.lit(cutoff)
        train = legs.where(before & F.col("label").isNotNull())
        encoding = learn_encoding(train, "label", scratch, transform)
        known, names = apply_encoding(encoding, train, out_of_fold=True)
        asked, _ = apply_encoding(encoding, legs.where(~before))
        assembler = VectorAssembler(inputCols=[*names, "log_distance"], outputCol="features")
        model = estimator.fit(scratch.keep(assembler.transform(known).select("features", "label")))
        return materialize(model.transform(assembler.transform(asked)).select("leg_id", prediction))


def cancellation_risk(clean: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Probability of cancellation for every clean leg (with ``RAW_FEATURES``) scheduled at or after ``cutoff``,
    learned from the legs scheduled before it. Returns ``leg_id`` and ``cancel_probability``."""
    classifier = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=0.001, tol=1e-4, labelCol="label")
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    return _predict(clean, cutoff, F.col("status") == CANCELLED, classifier, probability, _log_odds)


def delay_prediction(clean: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Predicted departure delay in minutes for every clean leg (with ``RAW_FEATURES``) scheduled at or after
    ``cutoff``, learned from flown legs with a known delay scheduled before it.
    Returns ``leg_id`` and ``predicted_delay``."""
    regression = LinearRegression(regParam=0.01, solver="normal", labelCol="label")
    delay = F.when(F.col("status") == FLOWN, F.col("delay_minutes"))
    return _predict(clean, cutoff, delay, regression, F.col("prediction").alias("predicted_delay"))
