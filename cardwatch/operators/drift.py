"""Feature drift by the Population Stability Index against a baseline profile.

The baseline profile holds, per monitored feature, the value count, mean and
the decile edges ``[-inf, q10, ..., q90, +inf]``. A value goes to bucket
``b`` = number of inner edges <= value, so bins are left-closed and a value on
a repeated edge lands in the last such bin. Shares are floored at 1e-4 and not
renormalised; PSI = sum((actual - expected) * ln(actual / expected)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up
from cardwatch.functions.quantiles import exact_quantiles

DECILES = tuple(round(0.1 * i, 1) for i in range(1, config.PSI_BUCKETS))
BASELINE = "baseline"


def long_values(df: DataFrame, window_col: str, features: Sequence[str] = config.DRIFT_FEATURES) -> DataFrame:
    """``(window, feature, value)`` rows of the features present in ``df``; NULL and NaN dropped."""
    present = [f for f in features if f in df.columns]
    wide = df.select(F.col(window_col).alias("window"), *[F.col(f).cast("double").alias(f) for f in present])
    long = wide.unpivot(["window"], present, "feature", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def baseline_profile(baseline_long: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per feature: ``n``, ``edges`` (11 doubles) and the unrounded ``mean``.

    ``exact`` uses interpolated order statistics; otherwise ``percentile_approx``
    with the given accuracy (rank error about n / accuracy), for very large
    baselines.
    """
    stats = baseline_long.groupBy("feature").agg(F.avg("value").alias("mean"))
    if exact:
        q = exact_quantiles(baseline_long, ["feature"], "value", DECILES)
    else:
        q = baseline_long.groupBy("feature").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", list(DECILES), accuracy).alias("quantiles"))
    edges = F.concat(F.array(F.lit(float("-inf"))), F.col("quantiles"), F.array(F.lit(float("inf"))))
    return q.join(stats, "feature").select("feature", F.col("n").cast("long").alias("n"), edges.alias("edges"), "mean")


def bucket_of(value, edges):
    """Number of inner edges <= value (0 .. 9)."""
    # added up one by one, as Spark compiles comparisons but not a filter over an array
    below = [F.coalesce(F.get(edges, F.lit(i)) <= value, F.lit(False)).cast("int") for i in range(1, config.PSI_BUCKETS)]
    return F.when(edges.isNotNull(), sum(below[1:], below[0]))


def bucket_totals(long: DataFrame, profile: DataFrame) -> DataFrame:
    """Number and sum of the values per window, feature and bucket; a feature without a profile has a null bucket."""
    edges = F.broadcast(profile.select("feature", "edges"))
    return (long.join(edges, "feature", "left")
            .withColumn("bucket", bucket_of(F.col("value"), F.col("edges")))
            .groupBy("window", "feature", "bucket").agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total")))


def bucket_histogram(long: DataFrame, profile: DataFrame, grid: DataFrame) -> DataFrame:
    """Count and floored share per window, feature and bucket, empty buckets included.

    ``grid`` lists every (window, feature, bucket) to report (see
    ``report_grid``). The profile is one row per monitored feature, so it is
    broadcast.
    """
    edges = F.broadcast(profile.select("feature", "edges"))
    b = long.join(edges, "feature").withColumn("bucket", bucket_of(F.col("value"), F.col("edges")))
    counts = b.groupBy("window", "feature", "bucket").agg(F.count(F.lit(1)).alias("count"))
    h = grid.join(counts, ["window", "feature", "bucket"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    totals = Window.partitionBy("window", "feature")
    h = h.withColumn("_n", F.sum("count").over(totals))
    share = F.greatest(F.try_divide(F.col("count").cast("double"), F.col("_n").cast("double")),
                       F.lit(config.PSI_MIN_SHARE))
    return h.select("window", "feature", "bucket", "count", share.alias("share"), F.col("_n").alias("window_n"))


def psi(histogram: DataFrame) -> DataFrame:
    """PSI per target window and feature; 0.0 when either side has no values."""
    base = histogram.filter(F.col("window") == BASELINE).select(
        "feature", "bucket", F.col("share").alias("_e"), F.col("window_n").alias("_en"))
    tgt = histogram.filter(F.col("window") != BASELINE)
    j = tgt.join(base, ["feature", "bucket"])
    term = (F.col("share") - F.col("_e")) * F.log(F.col("share") / F.col("_e"))
    agg = j.groupBy("window", "feature").agg(F.sum(term).alias("_psi"), F.max("window_n").alias("_n"),
                                             F.max("_en").alias("_en"))
    value = F.when((F.col("_n") > 0) & (F.col("_en") > 0), F.col("_psi")).otherwise(F.lit(0.0))
    return agg.select("window", "feature", value.alias("psi"))


def drift_status(psi_col) -> F.Column:
    return (F.when(psi_col >= F.lit(config.PSI_CRITICAL), F.lit("CRITICAL_DRIFT"))
            .when(psi_col >= F.lit(config.PSI_MODERATE), F.lit("MODERATE_DRIFT"))
            .otherwise(F.lit("NO_DRIFT")))


def drift_report(psi_df: DataFrame, long: DataFrame, profile: DataFrame) -> DataFrame:
    """Status, rounded PSI and both means per target window and feature."""
    means = long.filter(F.col("window") != BASELINE).groupBy("window", "feature").agg(
        F.avg("value").alias("_cur"))
    j = psi_df.join(means, ["window", "feature"], "left").join(
        F.broadcast(profile.select("feature", F.col("mean").alias("_base"))), "feature", "left")
    return j.select("window", "feature", half_up("psi", 4).alias("psi"), drift_status(F.col("psi")).alias("status"),
                    half_up("_base", 2).alias("baseline_mean"),
                    F.coalesce(half_up("_cur", 2), F.lit(0.0)).alias("current_mean"), F.col("psi").alias("psi_raw"))


def drift_summary(psi_df: DataFrame) -> DataFrame:
    """Greatest PSI over features per window and whether it calls for retraining."""
    agg = psi_df.groupBy("window").agg(F.max("psi").alias("_max"))
    return agg.select("window", half_up("_max", 4).alias("max_psi"),
                      (F.col("_max") >= F.lit(config.PSI_CRITICAL)).alias("requires_retraining"))


def retrain_triggers(summary: DataFrame, order_col: str = "window") -> DataFrame:
    """Action and promoted version per window; the n-th trigger promotes ``v2.4.{n+1}``.

    There is one row per monitored window, so the running count is a small
    window over that table.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum(F.col("requires_retraining").cast("int")).over(w)
    out = summary.withColumn("_n", n)
    trig = F.col("requires_retraining")
    return out.select(
        "*", trig.alias("triggered"),
        F.when(trig, F.lit(config.ACTION_RETRAIN)).otherwise(F.lit(config.ACTION_MONITOR)).alias("action"),
        F.when(trig, F.format_string(config.RETRAIN_VERSION_FORMAT, F.col("_n") + F.lit(1)))
        .otherwise(F.lit(config.ENSEMBLE_VERSION)).alias("model_version_promoted")).drop("_n")


def report_grid(spark: SparkSession, windows: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Every (window, feature, bucket) cell to report: a small table built from the parameters."""
    rows = [(w, f, b) for w in windows for f in features for b in range(config.PSI_BUCKETS)]
    return spark.createDataFrame(rows, "window string, feature string, bucket int")
