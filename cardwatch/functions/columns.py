"""Column helpers shared by the operators (all built-in Spark expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column | str, digits: int) -> Column:
    """Round half away from zero on the decimal value (Spark ``round``)."""
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def to_cents(col: Column | str) -> Column:
    """Money as whole cents, so sums do not depend on partitioning or order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("long")


def from_cents(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / F.lit(100.0)


def ts_micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def hash_bucket(col: Column | str, modulus: int) -> Column:
    """First 8 hex digits of the MD5 of the text, as an integer, modulo ``modulus``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long") % F.lit(modulus)


def transaction_content_id(user_id: Column, card_id: Column, merchant_id: Column, amount: Column, ts: Column) -> Column:
    """Stable id for a transaction that arrived without one.

    Lower-case hex MD5 of user, card, merchant, amount with 2 decimals and
    event time in epoch microseconds, joined by ``|``.
    """
    return F.md5(F.concat_ws(
        "|", user_id, card_id, merchant_id, F.format_string("%.2f", amount), F.unix_micros(ts).cast("string")))


def exact_ratio(numerator: Column, denominator: Column, digits: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` of two integers, half up on the exact decimal value.

    Decimal arithmetic keeps ties such as 10.005 exact, so rounding does not
    depend on binary floating point. NULL when the denominator is 0 or NULL.
    """
    num = (numerator.cast("decimal(20,0)") * F.lit(scale).cast("decimal(20,0)")).cast("decimal(20,0)")
    den = F.when(denominator != 0, denominator).cast("decimal(20,0)")
    return F.round(num / den, digits).cast("double")


def cents_average(cents: Column, count: Column, digits: int = 2) -> Column:
    """Average money value of ``count`` items summing to ``cents``, half up to ``digits``."""
    num = cents.cast("decimal(20,0)")
    den = (F.when(count != 0, count).cast("decimal(20,0)") * F.lit(100).cast("decimal(20,0)")).cast("decimal(20,0)")
    return F.round(num / den, digits).cast("double")


def pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half up; NULL when the denominator is 0."""
    return exact_ratio(numerator, denominator, digits, scale=100)
