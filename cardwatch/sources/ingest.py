"""Ingest of landed transaction records and of raw scoring-request bodies.

Both ingests apply the source's defaults, keep rejected input with a reason
and return typed transactions with the declared column order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.columns import transaction_content_id
from cardwatch.sources.schemas import REQUIRED_FIELDS, TRANSACTION_FIELDS

ACCEPTED_COLUMNS = [name for name, _ in TRANSACTION_FIELDS] + ["ingest_ts", "id_generated"]


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame


def _first_missing(columns: list[str]) -> Column:
    """Name of the first required field that is NULL, or NULL when all are present."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def validate_card_txns(raw: DataFrame) -> IngestResult:
    """Apply source defaults and split records into accepted and rejected.

    Rejected records lack a required field (NULL; empty text is present) and
    carry ``reason`` = ``missing:<first missing field>``. Accepted records get
    ``ts`` defaulted to ``ingest_ts``, NULL booleans as false and a content
    hash as id when ``transaction_id`` is NULL (``id_generated`` true).
    No rows are de-duplicated here.
    """
    flagged = raw.withColumn("_missing", _first_missing(list(REQUIRED_FIELDS)))
    rejected = (flagged.filter(F.col("_missing").isNotNull())
                .withColumn("reason", F.concat(F.lit("missing:"), F.col("_missing"))).drop("_missing"))
    ok = flagged.filter(F.col("_missing").isNull()).drop("_missing")
    ts = F.coalesce(F.col("ts"), F.col("ingest_ts"))
    ok = (ok.withColumn("ts", ts)
          .withColumn("is_international", F.coalesce(F.col("is_international"), F.lit(False)))
          .withColumn("is_fraud_ground_truth", F.coalesce(F.col("is_fraud_ground_truth"), F.lit(False)))
          .withColumn("id_generated", F.col("transaction_id").isNull())
          .withColumn("transaction_id", F.coalesce(
              F.col("transaction_id"),
              transaction_content_id(F.col("user_id"), F.col("card_id"), F.col("merchant_id"),
                                     F.col("amount"), F.col("ts")))))
    return IngestResult(ok.select(*ACCEPTED_COLUMNS), rejected)


def keep_first_delivery(accepted: DataFrame) -> DataFrame:
    """One row per transaction_id: the earliest ``ingest_ts`` delivery.

    A ``min`` over a struct led by ``ingest_ts`` is a plain aggregate, so the
    map side pre-combines repeats before the shuffle and ties resolve the same
    way on every run.
    """
    others = [c for c in ACCEPTED_COLUMNS if c not in ("transaction_id", "ingest_ts")]
    first = (accepted.groupBy("transaction_id")
             .agg(F.min(F.struct("ingest_ts", *others)).alias("_first")))
    return first.select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in others + ["ingest_ts"]]) \
        .select(*ACCEPTED_COLUMNS)


def ingest_card_txns(raw: DataFrame) -> IngestResult:
    """Validated, defaulted and de-duplicated transactions, plus the rejects."""
    result = validate_card_txns(raw)
    return IngestResult(keep_first_delivery(result.accepted), result.rejected)


# ---------------------------------------------------------------- payloads

_BODY_FIELDS = ("transaction_id", "user_id", "card_id", "amount", "merchant_category_code", "merchant_id",
                "timestamp", "device_id", "ip_address", "location_lat", "location_lon",
                "distance_from_home_km", "is_international", "is_fraud_ground_truth")
_CORRUPT_SCHEMA = T.StructType([T.StructField("_corrupt", T.StringType())])
_DOUBLE_FIELDS = ("amount", "location_lat", "location_lon", "distance_from_home_km")
_BOOL_FIELDS = ("is_international", "is_fraud_ground_truth")

PAYLOAD_COLUMNS = ["request_id", "received_at"] + [name for name, _ in TRANSACTION_FIELDS]


def _as_bool(text: Column) -> Column:
    lowered = F.lower(text)
    return (F.when(lowered.isin("true", "1"), F.lit(True))
            .when(lowered.isin("false", "0"), F.lit(False)))


#: Decimal numbers, as JSON or a form field writes them: "12.50", ".5", "+5", "0742".
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Epoch seconds of the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _as_double(text: Column) -> Column:
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def _as_text(text: Column, name: str) -> Column:
    """The text, unless the body has an object or array in its place.

    Both read as text that starts with a bracket. Only bodies with such a text are parsed again, for its type.
    """
    value = F.try_variant_get(F.try_parse_json(F.col("_body")), f"$.{name}", "variant")
    return F.when(~F.substring(text, 1, 1).isin("{", "[") | (F.schema_of_variant(value) == "STRING"), text)


def _as_int(text: Column) -> Column:
    number = _as_double(text)
    return F.when(number == F.floor(number), number.try_cast("int"))


def parse_payloads(payloads: DataFrame) -> IngestResult:
    """Typed transactions of JSON request bodies, and the bodies that are rejected; see :func:`typed_payloads`."""
    return split_payloads(typed_payloads(payloads))


def typed_payloads(payloads: DataFrame) -> DataFrame:
    """Parse JSON request bodies into typed fields, with ``reason`` for those to reject.

    Every body field is first read as text (a JSON number or boolean keeps its
    literal text), then typed: numbers accept finite JSON numbers and numeric
    text, booleans accept true/false and 0/1, text accepts no object or array
    but any text that looks like one. A body that is not one JSON object, lacks
    a required field, has one NULL, or has a value that cannot be typed, is
    rejected with ``reason``. Absent ``timestamp`` defaults to ``received_at``,
    absent booleans to false, absent ``transaction_id`` to the content hash.
    """
    # Leading and trailing white space of any kind (spaces, newlines, tabs) is ignored.
    trimmed = payloads.select("request_id", "received_at",
                              F.regexp_replace(F.col("body"), r"^\s+|\s+$", "").alias("_body"))
    # One pass each: the field texts (json_tuple is a generator, so the optimizer
    # cannot split it into one parse per field), the key list, and the
    # malformed-record flag.
    parsed = trimmed.select(
        "request_id", "received_at", "_body",
        F.json_tuple(F.col("_body"), *_BODY_FIELDS).alias(*[f"_raw_{n}" for n in _BODY_FIELDS]),
        F.json_object_keys(F.col("_body")).alias("_keys"),
        # an array of the body and a number has two elements only if the body is one value
        (F.json_array_length(F.concat(F.lit("["), F.col("_body"), F.lit(",0]"))) == 2).alias("_single"),
        F.from_json(F.col("_body"), _CORRUPT_SCHEMA,
                    {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})["_corrupt"].alias("_corrupt"))

    def present(name: str) -> Column:
        return F.array_contains(F.col("_keys"), name)

    typed = {}
    for name in _BODY_FIELDS:
        raw = F.col(f"_raw_{name}")
        if name in _DOUBLE_FIELDS:
            typed[name] = _as_double(raw)
        elif name == "merchant_category_code":
            typed[name] = _as_int(raw)
        elif name in _BOOL_FIELDS:
            typed[name] = _as_bool(raw)
        elif name == "timestamp":
            seconds = _as_double(raw)
            seconds = F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
            typed[name] = F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).cast("long"))
        else:
            typed[name] = _as_text(raw, name)
    cols = [F.col("request_id"), F.col("received_at"), F.col("_keys")] + [
        typed[n].alias(n) for n in _BODY_FIELDS] + [F.col(f"_raw_{n}") for n in _BODY_FIELDS] + [
        F.col("_corrupt"), F.coalesce("_single", F.lit(False)).alias("_single")]
    t = parsed.select(*cols)

    reason = F.when(F.col("_keys").isNull() | F.col("_corrupt").isNotNull() | ~F.col("_single"), F.lit("invalid_json"))
    for name in REQUIRED_FIELDS:
        reason = reason.when(F.col(f"_raw_{name}").isNull(), F.lit(f"missing:{name}"))
    for name in _BODY_FIELDS:
        # A present value that did not type, or an optional field sent as null.
        reason = reason.when(present(name) & F.col(name).isNull(), F.lit(f"invalid:{name}"))
    return t.select("request_id", "received_at", *_BODY_FIELDS, reason.alias("reason"))


def split_payloads(t: DataFrame) -> IngestResult:
    """Accepted transactions with their defaults, and rejected bodies, of :func:`typed_payloads`."""
    rejected = t.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")
    ok = t.filter(F.col("reason").isNull())
    ts = F.coalesce(F.col("timestamp"), F.col("received_at"))
    ok = ok.select(
        "request_id", "received_at",
        F.coalesce(F.col("transaction_id"), transaction_content_id(
            F.col("user_id"), F.col("card_id"), F.col("merchant_id"), F.col("amount"), ts)).alias("transaction_id"),
        "user_id", "card_id", "amount", "merchant_category_code", "merchant_id", ts.alias("ts"), "device_id",
        "ip_address", "location_lat", "location_lon", "distance_from_home_km",
        F.coalesce(F.col("is_international"), F.lit(False)).alias("is_international"),
        F.coalesce(F.col("is_fraud_ground_truth"), F.lit(False)).alias("is_fraud_ground_truth"))
    return IngestResult(ok.select(*PAYLOAD_COLUMNS), rejected)
