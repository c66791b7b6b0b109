"""Message envelopes: encode retail lines as messages, parse landed messages
into typed events, and apply the Silver rules (filter and deduplicate).

All functions are DataFrame-to-DataFrame. Except for ``landing_outcomes``, which
stores its counts, they work on batch and streaming frames alike and trigger
no Spark action.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import messages as M
from emporium.functions.timecols import format_utc_millis, utc_date
from emporium.schemas import AMOUNT_TYPE, REQUIRED_COLUMNS, SILVER_COLUMNS
from emporium.workspace import materialize

PARSED_COLUMNS = [
    "event_ts",
    "user_id",
    "event_type",
    "item_id",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "price",
]

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Reasons a landed record is kept out of Silver, in the order they are tested.
REJECT_REASONS = [
    ("not_json", "parse_ok"),
    ("bad_timestamp", "event_ts"),
    ("no_user", "user_id"),
    ("no_event_type", "event_type"),
    ("no_item", "item_id"),
]


def encode_envelope(lines: DataFrame) -> DataFrame:
    """Encode retail invoice lines as JSON event messages, one per line.

    Every line is a ``purchase`` by its customer of its stock code; the
    original fields travel in ``raw_data``. Null fields are written as JSON
    null, not left out. Extra input columns (such as ``invoice_ts``) are
    kept beside ``value`` so callers can order or partition by them.
    """
    raw = F.struct(
        F.col("invoice").alias(M.WIRE_INVOICE),
        F.col("stock_code").alias(M.WIRE_STOCK_CODE),
        F.col("description").alias(M.WIRE_DESCRIPTION),
        F.col("quantity").alias(M.WIRE_QUANTITY),
        F.col("price").alias(M.WIRE_PRICE),
    )
    envelope = F.struct(
        format_utc_millis("invoice_ts").alias(M.WIRE_TIMESTAMP),
        F.col("customer_id").alias(M.WIRE_USER),
        F.lit("purchase").alias(M.WIRE_EVENT_TYPE),
        F.col("stock_code").alias(M.WIRE_ITEM),
        raw.alias(M.WIRE_RAW),
    )
    return lines.withColumn("value", F.to_json(envelope, {"ignoreNullFields": "false"}))


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON parsers in frames built here accept an object that repeats a key, and take its last value.

    A frame keeps the setting it was built with, so the session's own is put back at once.
    """
    before = spark.conf.get(REPEATED_KEYS, None)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REPEATED_KEYS)
        else:
            spark.conf.set(REPEATED_KEYS, before)


def parse_envelope(bronze: DataFrame, with_country: bool = False) -> DataFrame:
    """Parse the ``value`` of each landed record into typed event columns.

    Adds ``parse_ok`` (the value is a JSON object) and the nine parsed
    fields; a field that is absent, JSON null or of the wrong JSON type is
    null. No record is dropped or merged. Other input columns are kept.
    """
    # Each message is parsed exactly once, by a one-row generator. Parsing
    # in a plain projection would let the optimizer substitute the parse
    # into every later predicate on a parsed field (the Silver filters) and
    # push those predicates below the scan's repartition, parsing each
    # message once per predicate in fewer tasks. The typed fields come out of
    # a generator too, or every filter on them would work them out again.
    with repeated_keys_allowed(bronze.sparkSession):
        listed = bronze.select("*", F.inline(F.array(F.struct(M.parse_message("value").alias("_listed")))))
    parsed = listed.select("*", F.inline(F.array(F.struct(M.whole_message(F.col("_listed")).alias("_msg"))))).drop("_listed")
    m = F.col("_msg")
    cols: dict[str, Column] = {"parse_ok": M.is_object("value", m)}
    cols.update(M.message_columns(m))
    if with_country:
        cols["country"] = M.country_field(m)
    kept = [F.col(c) for c in bronze.columns if c not in cols]
    return parsed.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))))


def line_amount(events: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Add ``amount = quantity x price``, exact decimal; null if either is null."""
    return events.withColumn("amount", F.col(quantity) * F.col(price))


def drop_incomplete(events: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Remove rows with a null in any mandatory column."""
    return events.dropna(subset=required or REQUIRED_COLUMNS)


def to_silver_columns(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project parsed events onto the Silver layout (amount and UTC date added)."""
    return parsed.select(
        *PARSED_COLUMNS,
        (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE).alias("amount"),
        utc_date("event_ts").alias("event_date"),
        *(extra or []),
    )


def deduplicate_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct key (default: the whole row).

    On a batch frame this is one hash aggregate with map-side partial
    deduplication. On a stream, put ``event_ts`` among the keys and set a
    watermark first so that state is bounded.
    """
    return events.dropDuplicates(keys) if keys else events.dropDuplicates()


def valid_events(bronze: DataFrame, with_country: bool = False) -> DataFrame:
    """Records that pass the Silver filters, before deduplication.

    Every input column (``record_id``, ``arrival_ts`` ...) is kept beside the
    Silver columns.
    """
    parsed = parse_envelope(bronze, with_country=with_country)
    kept = drop_incomplete(parsed.where(F.col("parse_ok")))
    carry = [c for c in bronze.columns if c not in SILVER_COLUMNS]
    return to_silver_columns(kept, extra=carry + (["country"] if with_country else []))


def silver_events(bronze: DataFrame, with_country: bool = False) -> DataFrame:
    """The Silver table: parsed, typed, null-filtered, exact repeats removed."""
    cols = SILVER_COLUMNS + (["country"] if with_country else [])
    return deduplicate_events(valid_events(bronze, with_country=with_country).select(*cols))


def first_arrivals(bronze: DataFrame) -> DataFrame:
    """Silver with ``first_arrival``, when the first record of each row landed.

    The rows with a first arrival up to some instant are the Silver table of that time.
    """
    return valid_events(bronze).groupBy(*SILVER_COLUMNS).agg(F.min("arrival_ts").alias("first_arrival"))


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the first Silver rule a parsed record breaks, null if none."""
    reason = F.lit(None).cast("string")
    for name, column in reversed(REJECT_REASONS):
        failed = ~F.col(column) if column == "parse_ok" else F.col(column).isNull()
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return parsed.withColumn("reason", reason)


def rejected_messages(bronze: DataFrame) -> DataFrame:
    """Landed records that Silver rejects, with the first rule each breaks."""
    return (
        with_reject_reason(parse_envelope(bronze))
        .where(F.col("reason").isNotNull())
        .select("record_id", "arrival_ts", "reason", "value")
    )


def landing_records(messages: DataFrame, user: str, sent_at: str, topic: str = "retail-events",
                    partitions: int = 8) -> DataFrame:
    """Messages as landing records: id, topic partition chosen by user, arrival time, value.

    The arrival time is the time the message was sent (``sent_at``); the
    partition is a hash of the user, as a keyed producer would choose it.
    """
    partition = F.pmod(F.hash(F.col(user)), F.lit(partitions)).cast("string")
    return messages.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.concat(F.lit(f"{topic}-"), partition).alias("source"),
        F.col(sent_at).alias("arrival_ts"),
        "value",
    )


def landing_outcomes(bronze: DataFrame) -> DataFrame:
    """What became of the landed records of each UTC day: ``arrival_date``, ``outcome`` and ``records``.

    Of the records that give the same Silver row, the first to land is
    ``accepted`` and the others are each a ``repeat``. Invalid records carry the
    first rule they break. Records are counted per row and day before they
    meet, so a message sent again and again is no more work than any other.
    """
    parsed = with_reject_reason(parse_envelope(bronze))
    silver = to_silver_columns(parsed, extra=[utc_date("arrival_ts").alias("arrival_date"), "reason"])
    keys = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in SILVER_COLUMNS]
    per_row = silver.groupBy("arrival_date", "reason", *keys).agg(F.count("*").alias("records"))
    per_row = materialize(per_row, "landed-rows")
    valid = per_row.where("reason is null")
    accepted = valid.groupBy(*SILVER_COLUMNS).agg(F.min("arrival_date").alias("arrival_date")).groupBy("arrival_date").agg(
        F.count("*").alias("accepted"))
    landed = valid.groupBy("arrival_date").agg(F.sum("records").alias("landed"))
    first = F.coalesce("accepted", F.lit(0))
    outcomes = F.inline(F.array(
        F.struct(F.lit("accepted").alias("outcome"), first.alias("records")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("landed") - first).alias("records"))))
    rejected = per_row.where("reason is not null").groupBy("arrival_date", F.col("reason").alias("outcome")).agg(
        F.sum("records").alias("records"))
    return landed.join(accepted, "arrival_date", "left").select("arrival_date", outcomes).where("records > 0").unionByName(rejected)
