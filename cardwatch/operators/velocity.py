"""Per-user velocity, recency and amount-ratio features at each transaction.

Rows of a user are ordered by ``ts`` then ``transaction_id`` (byte order), and
each row sees exactly the rows before it in that order plus itself: same-time
peers with a larger id are not yet seen. Trailing windows cover
``(t - span, t]``. Money is summed in whole cents.

All features are computed on a narrow projection and come back keyed and
partitioned by ``transaction_id``, so joining them to the transactions costs
no further shuffle of the wide rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import cents_average, exact_ratio, from_cents, half_up, to_cents
from cardwatch.operators.running import DAY_MICROS, HOUR_MICROS, USER_CHUNK_MICROS, chunked_running

_EVENT, _PROBE_1H, _PROBE_24H = 0, 1, 2


def _velocity_core(txns: DataFrame, chunk_micros: int, only: Column, earlier: DataFrame | None) -> DataFrame:
    """Counts and cent sums: cumulative, at t - 1 h and at t - 24 h, and the previous time."""
    base = txns.select("transaction_id", "user_id", F.unix_micros("ts").alias("_t"), to_cents("amount").alias("_c"),
                       only.alias("_only"))
    events = base.select(
        "user_id", "_t", F.lit(0).alias("_g"), F.col("transaction_id").alias("_tb"),
        F.when(F.col("_only"), F.col("transaction_id")).alias("_src"), F.lit(_EVENT).alias("_kind"),
        F.lit(1).cast("long").alias("_n"), F.coalesce("_c", F.lit(0)).cast("long").alias("_cents"),
        F.col("_t").alias("_et"))

    def probe(span: int, kind: int) -> DataFrame:
        # A probe sorts after every event at its own instant, so its running
        # total counts the events with ts <= t - span.
        return base.where("_only").select(
            "user_id", (F.col("_t") - F.lit(span)).alias("_t"), F.lit(1).alias("_g"),
            F.lit(None).cast("string").alias("_tb"), F.col("transaction_id").alias("_src"),
            F.lit(kind).alias("_kind"), F.lit(0).cast("long").alias("_n"),
            F.lit(0).cast("long").alias("_cents"), F.lit(None).cast("long").alias("_et"))

    rows = events.unionByName(probe(HOUR_MICROS, _PROBE_1H)).unionByName(probe(DAY_MICROS, _PROBE_24H))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(
            "user_id", F.unix_micros("until").alias("_t"), F.lit(0).alias("_g"), F.lit(None).cast("string").alias("_tb"),
            F.lit(None).cast("string").alias("_src"), F.lit(_EVENT).alias("_kind"), F.col("n").alias("_n"),
            F.col("cents").alias("_cents"), F.unix_micros("last_ts").alias("_et")))
    run = chunked_running(rows, "user_id", "_t", ["_g", "_tb"], sum_cols=["_n", "_cents"],
                          prev_max_cols=["_et"], chunk_micros=chunk_micros)

    def at(kind: int, col: str):
        return F.max(F.when(F.col("_kind") == kind, F.col(col)))

    return run.where(F.col("_src").isNotNull()).groupBy(F.col("_src").alias("transaction_id")).agg(
        at(_EVENT, "run__n").alias("n_cum"), at(_EVENT, "run__cents").alias("c_cum"),
        at(_EVENT, "prev__et").alias("prev_t"), at(_EVENT, "_t").alias("t"),
        at(_PROBE_1H, "run__n").alias("n_before_1h"),
        at(_PROBE_24H, "run__n").alias("n_before_24h"), at(_PROBE_24H, "run__cents").alias("c_before_24h"))


def velocity_features(txns: DataFrame, chunk_micros: int = USER_CHUNK_MICROS, only: Column | None = None,
                      earlier: DataFrame | None = None) -> DataFrame:
    """All per-user sequence features of each transaction, keyed by ``transaction_id``.

    Columns: txn_count_cum, sum_amount_cum, avg_amount_cum, txn_count_1h,
    txn_count_24h, sum_amount_24h, avg_amount_24h, avg_amount_24h_raw,
    time_since_last_txn_sec. ``txns`` needs transaction_id, user_id (non-null),
    ts (non-null) and amount, one row per transaction_id. With ``only``, a
    condition, the other transactions count as history but get no row.

    ``earlier`` stands for still older transactions that are not in ``txns``:
    per user their number ``n``, their sum in ``cents`` and ``last_ts``, the time
    of the last transaction before those that get a row. They are older than
    ``until``, which is at least 24 h before each transaction that gets a row.
    """
    core = _velocity_core(txns, chunk_micros, F.lit(True) if only is None else only, earlier)
    n24 = F.col("n_cum") - F.col("n_before_24h")
    c24 = F.col("c_cum") - F.col("c_before_24h")
    avg24_raw = from_cents(c24) / n24
    gap_micros = F.greatest(F.col("t") - F.col("prev_t"), F.lit(int(config.MIN_RECENCY_SEC * 1_000_000)))
    # greatest() skips NULL, so the cold start is decided before the floor.
    recency = F.when(F.col("prev_t").isNull(), F.lit(config.COLD_START_RECENCY_SEC)).otherwise(
        exact_ratio(gap_micros, F.lit(1_000_000), 1))
    return core.select(
        "transaction_id",
        F.col("n_cum").alias("txn_count_cum"),
        from_cents("c_cum").alias("sum_amount_cum"),
        cents_average(F.col("c_cum"), F.col("n_cum")).alias("avg_amount_cum"),
        (F.col("n_cum") - F.col("n_before_1h")).alias("txn_count_1h"),
        n24.alias("txn_count_24h"),
        from_cents(c24).alias("sum_amount_24h"),
        cents_average(c24, n24).alias("avg_amount_24h"),
        avg24_raw.alias("avg_amount_24h_raw"),
        recency.alias("time_since_last_txn_sec"))


def amount_ratio(amount, avg_raw):
    """amount / (unrounded 24 h average + 1), half up to 2 decimals; NULL on a zero denominator."""
    return half_up(F.try_divide(amount, avg_raw + F.lit(1.0)), 2)


def with_velocity(txns: DataFrame, chunk_micros: int = USER_CHUNK_MICROS, only: Column | None = None,
                  earlier: DataFrame | None = None) -> DataFrame:
    """The transactions with their velocity, recency and ratio features; with ``only``, those that meet it."""
    feats = velocity_features(txns, chunk_micros, only, earlier)
    out = (txns if only is None else txns.where(only)).join(feats, "transaction_id", "left")
    return out.withColumn("amount_to_avg_ratio", amount_ratio(F.col("amount"), F.col("avg_amount_24h_raw")))


def velocity_cumulative(txns: DataFrame) -> DataFrame:
    f = with_velocity(txns)
    return f.select("transaction_id", "user_id", "ts", "txn_count_cum", "sum_amount_cum", "avg_amount_cum")


def velocity_windowed(txns: DataFrame) -> DataFrame:
    f = with_velocity(txns)
    return f.select("transaction_id", "user_id", "ts", "txn_count_1h", "txn_count_24h", "sum_amount_24h",
                    "avg_amount_24h")


def time_since_last(txns: DataFrame) -> DataFrame:
    f = with_velocity(txns)
    return f.select("transaction_id", "user_id", "ts", "time_since_last_txn_sec")


def amount_to_avg_ratio(txns: DataFrame) -> DataFrame:
    f = with_velocity(txns)
    return f.select("transaction_id", "amount_to_avg_ratio")
