"""Running totals per key that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; a
hot account or the stable deployment would then be processed by one core.
Here the rows of a key are split into fixed event-time chunks:

1. within each ``(key, chunk)`` a window computes running totals;
2. per ``(key, chunk)`` totals (a small, pre-aggregated table) are prefix-summed
   over the chunks of the key;
3. the prefix of earlier chunks is added back by an equi-join on ``(key, chunk)``.

Probe rows (value 0) can be mixed in to read the running total at any instant,
which turns trailing time windows into "total now minus total at t - span".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
DEFAULT_CHUNK_MICROS = HOUR_MICROS
#: For keys of which most have a few rows a day, such as users: with short chunks, the totals would be as many as the rows.
USER_CHUNK_MICROS = 7 * DAY_MICROS


def chunked_running(df: DataFrame, key: str, time_col: str, order_cols: Sequence[str],
                    sum_cols: Sequence[str] = (), prev_max_cols: Sequence[str] = (),
                    chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Add ``run_<c>`` (inclusive running sum) and ``prev_<m>`` (max over earlier rows).

    Rows of one ``key`` are ordered by ``time_col`` (epoch microseconds, long)
    and then ``order_cols``. ``run_<c>`` sums ``c`` over all rows of the key up to
    and including the row; ``prev_<m>`` is the greatest non-null ``m`` over the
    rows strictly before it. ``key`` must not be NULL.
    """
    chunk = F.floor(F.col(time_col) / F.lit(chunk_micros)).cast("long")
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(time_col, *order_cols)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.sum(c).over(incl).alias(f"_in_{c}") for c in sum_cols],
                 *[F.max(m).over(excl).alias(f"_inprev_{m}") for m in prev_max_cols])

    totals = df.withColumn("_chunk", chunk).groupBy(key, "_chunk").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
        *[F.max(m).alias(f"_totmax_{m}") for m in prev_max_cols])
    wk = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_chunk",
        *[F.sum(f"_tot_{c}").over(wk).alias(f"_off_{c}") for c in sum_cols],
        *[F.max(f"_totmax_{m}").over(wk).alias(f"_offmax_{m}") for m in prev_max_cols])

    out = d.join(offsets, [key, "_chunk"], "left")
    out = out.select(
        *[c for c in df.columns],
        *[(F.col(f"_in_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).alias(f"run_{c}") for c in sum_cols],
        *[F.greatest(F.col(f"_inprev_{m}"), F.col(f"_offmax_{m}")).alias(f"prev_{m}") for m in prev_max_cols])
    return out
