"""Evaluation of a two-tier scorer against labels: confusion counts, rates, lift, threshold sweep."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up, pct
from cardwatch.operators import scoring
from cardwatch.operators.assemble import PRIMARY_FEATURES, model_columns

TIERS = ("primary", "layered")


def labelled_cases(cases: DataFrame) -> DataFrame:
    """Cases with NULL features as 0.0 and ``actual`` = label 1."""
    out = model_columns(cases, PRIMARY_FEATURES)
    return out.withColumn("actual", F.col("is_fraud_ground_truth") == F.lit(1))


def scorecard_tiers(cases: DataFrame) -> DataFrame:
    """Primary (scorecard after the floor) and layered (cascade final) scores of each case."""
    c = labelled_cases(cases).withColumn("is_international", F.col("is_international") == F.lit(1.0))
    scored = scoring.scorecard_cascade(c)
    return scored.select("case_id", "actual", F.col("primary_raw").alias("primary_score"),
                         F.col("final_raw").alias("layered_score"))


def confusion_matrix(tiered: DataFrame, primary_cut: float = config.EVAL_PRIMARY_CUT,
                     layered_cut: float = config.EVAL_LAYERED_CUT) -> DataFrame:
    """tp, fp, tn, fn per tier; each case counts once per tier (a NULL score is not flagged)."""
    long = tiered.select("actual", F.explode(F.array(
        F.struct(F.lit("primary").alias("tier"), (F.col("primary_score") >= F.lit(primary_cut)).alias("flag")),
        F.struct(F.lit("layered").alias("tier"), (F.col("layered_score") >= F.lit(layered_cut)).alias("flag")),
    )).alias("t")).select("actual", "t.tier", F.coalesce("t.flag", F.lit(False)).alias("flag"))
    return _counts(long.groupBy("tier"))


def _counts(grouped):
    a, f = F.col("actual"), F.col("flag")
    return grouped.agg(
        F.count_if(a & f).alias("tp"), F.count_if(~a & f).alias("fp"),
        F.count_if(~a & ~f).alias("tn"), F.count_if(a & ~f).alias("fn"))


def classification_rates(confusion: DataFrame) -> DataFrame:
    """FPR and catch rate in percent (half up, 2 decimals; NULL on empty denominators)."""
    fpr = pct(F.col("fp"), F.col("fp") + F.col("tn"))
    return confusion.select("tier", fpr.alias("fpr_pct"),
                            pct(F.col("tp"), F.col("tp") + F.col("fn")).alias("catch_rate_pct"),
                            F.col("fp").alias("false_declines"), fpr.alias("false_decline_rate_pct"))


def _raw_rate(num, den):
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def tier_lift(confusion: DataFrame) -> DataFrame:
    """Recall gain and FPR drop of the layered tier, in percentage points (1 decimal)."""
    rates = confusion.select(
        "tier", _raw_rate(F.col("tp"), F.col("tp") + F.col("fn")).alias("catch"),
        _raw_rate(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"))
    wide = rates.groupBy().agg(
        F.max(F.when(F.col("tier") == "primary", F.col("catch"))).alias("pc"),
        F.max(F.when(F.col("tier") == "layered", F.col("catch"))).alias("lc"),
        F.max(F.when(F.col("tier") == "primary", F.col("fpr"))).alias("pf"),
        F.max(F.when(F.col("tier") == "layered", F.col("fpr"))).alias("lf"))
    return wide.select(half_up(F.col("lc") - F.col("pc"), 1).alias("recall_gain_pp"),
                       half_up(F.col("pf") - F.col("lf"), 1).alias("fpr_drop_pp"))


def cut_index(score, steps: int = 100):
    """Largest k in 0..steps with score >= k / steps (exact double comparison), -1 if none."""
    k0 = F.floor(score * F.lit(float(steps))).cast("int")
    k = (F.when(score >= (k0 + F.lit(1)) / F.lit(float(steps)), k0 + F.lit(1))
         .when(score < k0 / F.lit(float(steps)), k0 - F.lit(1)).otherwise(k0))
    return F.least(F.greatest(k, F.lit(-1)), F.lit(steps))


def threshold_sweep(spark: SparkSession, tiered: DataFrame, score_col: str = "layered_score",
                    steps: int = 100) -> DataFrame:
    """Counts and rates at every cut-off k / steps, k = 0..steps.

    Cases are first counted per highest cut-off they pass (a distributed
    aggregate into at most steps + 2 groups); suffix sums over that small
    table give the counts at each cut-off.
    """
    s = F.col(score_col)
    per = tiered.select("actual", F.when(s.isNull(), F.lit(-1)).otherwise(cut_index(s, steps)).alias("k")) \
        .groupBy("k").agg(F.count_if(F.col("actual")).alias("_pos"), F.count_if(~F.col("actual")).alias("_neg"))
    totals = per.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N")).withColumn("_one", F.lit(1))
    grid = spark.createDataFrame([(k,) for k in range(-1, steps + 1)], "k int")
    g = grid.join(per, "k", "left").fillna(0, ["_pos", "_neg"])
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("tp", F.sum("_pos").over(w)).withColumn("fp", F.sum("_neg").over(w))
    # totals is one row; the keyed join attaches it to the 101 cut-offs.
    g = g.filter(F.col("k") >= 0).withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one", "left")
    g = g.select((F.col("k") / F.lit(float(steps))).alias("threshold"), F.col("tp").cast("long").alias("tp"),
                 F.col("fp").cast("long").alias("fp"), (F.col("N") - F.col("fp")).cast("long").alias("tn"),
                 (F.col("P") - F.col("tp")).cast("long").alias("fn"))
    return g.select("*", pct(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr_pct"),
                    pct(F.col("tp"), F.col("tp") + F.col("fn")).alias("catch_rate_pct"))


def threshold_optimize(spark: SparkSession, sweep: DataFrame, target_fpr: float = config.TARGET_FPR) -> DataFrame:
    """Smallest cut-off with unrounded FPR <= target; one row of NULLs when none qualifies."""
    target = Fraction(str(target_fpr)).limit_denominator(10 ** 9)
    # fp / (fp + tn) <= target, compared exactly in integers.
    meets = sweep.filter((F.col("fp") + F.col("tn") > 0) & (
        F.lit(target.denominator) * F.col("fp") <= F.lit(target.numerator) * (F.col("fp") + F.col("tn"))))
    best = meets.agg(F.min(F.struct("threshold", "fpr_pct", "catch_rate_pct")).alias("_b"))
    return best.select(F.col("_b.threshold").alias("threshold"), F.col("_b.fpr_pct").alias("fpr_pct"),
                       F.col("_b.catch_rate_pct").alias("catch_rate_pct"))
