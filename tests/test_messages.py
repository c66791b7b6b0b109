"""Message parsing rules on small made-up messages, and the encode/parse round trip."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.operators import envelope
from emporium.sources import tables

UTC = dt.timezone.utc


def message(**overrides):
    # A made-up message in the landing format.
    body = {
        "timestamp": "2025-09-01T10:00:05.123",
        "kullanici_id": "7",
        "olay_tipi": "purchase",
        "ilgili_id": "40318K",
        "raw_data": {"Invoice": "771204", "StockCode": "40318K", "Description": "Enamel Mug ",
                     "Quantity": 4, "Price": 3.15},
    }
    raw = overrides.pop("raw", {})
    body.update(overrides)
    body["raw_data"] = {**body["raw_data"], **raw}
    return json.dumps(body)


def bronze(spark, values):
    rows = [(i, "retail-events-0", dt.datetime(2025, 9, 1, 10, 1, tzinfo=UTC), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id long, source string, arrival_ts timestamp, value string")


def parsed(spark, values):
    return {r.record_id: r for r in envelope.parse_envelope(bronze(spark, values)).collect()}


def test_valid_message_fields(spark):
    row = parsed(spark, [message()])[0]
    assert row.parse_ok
    assert row.event_ts == dt.datetime(2025, 9, 1, 10, 0, 5, 123000)
    assert (row.user_id, row.event_type, row.item_id) == ("7", "purchase", "40318K")
    assert row.description == "Enamel Mug "
    assert row.quantity == 4 and row.price == Decimal("3.1500")


def test_field_typing_rules(spark):
    values = [
        message(extra={"retry": 1}),            # unknown field: ignored
        message(kullanici_id=7),                 # numeric user: its digits
        message(raw={"Quantity": "six"}),        # text quantity: null
        message(raw={"Quantity": "6"}),
        message(raw={"Quantity": 6.0}),          # decimal quantity: null
        message(raw={"Quantity": 10**12}),       # out of INT range: null
        message(raw={"Price": None}),
        message(raw={"Price": "2.50"}),          # text price: null
    ]
    rows = parsed(spark, values)
    assert rows[0].parse_ok and rows[0].quantity == 4
    assert rows[1].user_id == "7"
    assert [rows[i].quantity for i in (2, 3, 4, 5)] == [None] * 4
    assert rows[2].price == Decimal("3.1500")
    assert rows[6].price is None and rows[7].price is None


def test_repeated_keys_and_what_follows_a_message(spark):
    body = message()
    values = [
        body[:-1] + ', "kullanici_id": "8"}',    # the last of repeated keys counts
        body + ',"end",null',                    # more than one value
        body + ',"end"',
        body + " \n",
        body + "x",
    ]
    rows = parsed(spark, values)
    assert [rows[i].parse_ok for i in range(5)] == [True, False, False, True, False]
    assert rows[0].user_id == "8" and rows[3].user_id == "7"
    assert envelope.silver_events(bronze(spark, values)).count() == 2


def test_numeric_users_keep_their_digits(spark):
    # Numbers as text, to write them into the message as they are.
    numbers = {
        "123456789012345678901234567890123": None, "0.000000000001": None, "-12": None, "12.50": "12.5", "6.0": "6", "100": None,
        "1e3": "1000", "1E30": "1" + "0" * 30, "2.5e1": "25",
    }
    rows = parsed(spark, [message().replace('"7"', number) for number in numbers])
    assert [rows[i].user_id for i in range(len(numbers))] == [digits or number for number, digits in numbers.items()]


def test_lower_case_key_is_absent(spark):
    body = json.loads(message())
    body["raw_data"]["quantity"] = body["raw_data"].pop("Quantity")
    row = parsed(spark, [json.dumps(body)])[0]
    assert row.parse_ok and row.quantity is None


def test_rejected_records_and_reasons(spark):
    values = [
        message(),
        message(timestamp="not-a-time"),
        message(timestamp="2025/10/03 14:22:05"),
        message(timestamp="2025-02-30T00:00:00.000"),
        message()[:60],                          # truncated JSON
        "",
        "[1, 2]",
        message(kullanici_id=None),
        message(olay_tipi=None),
        json.dumps({k: v for k, v in json.loads(message()).items() if k != "ilgili_id"}),
    ]
    df = bronze(spark, values)
    reasons = {r.record_id: r.reason for r in envelope.rejected_messages(df).collect()}
    assert reasons == {1: "bad_timestamp", 2: "bad_timestamp", 3: "bad_timestamp", 4: "not_json",
                       5: "not_json", 6: "not_json", 7: "no_user", 8: "no_event_type", 9: "no_item"}
    assert envelope.silver_events(df).count() == 1


def test_resent_messages_collapse(spark):
    values = [message(), message(), message(kullanici_id=7), message(raw={"Quantity": 1})]
    silver = envelope.silver_events(bronze(spark, values))
    assert silver.count() == 2


def test_rejected_and_valid_partition_the_landing(spark):
    df = tables.read_messages(spark, data_dir("odd"))
    valid = envelope.valid_events(df).select("record_id")
    rejected = envelope.rejected_messages(df).select("record_id")
    assert valid.count() + rejected.count() == df.count()
    assert valid.intersect(rejected).count() == 0


def test_encode_then_parse_round_trip(spark):
    lines = tables.retail_lines(spark, data_dir("odd"))
    encoded = envelope.encode_envelope(lines)
    source = encoded.select("value", *[F.col(c).alias(f"src_{c}") for c in lines.columns])
    back = envelope.parse_envelope(source)

    def same(parsed_col, source_col):
        return F.col(parsed_col).eqNullSafe(F.col(source_col))

    mismatched = back.where(
        ~F.col("parse_ok")
        | ~same("event_ts", "src_invoice_ts")
        | ~same("user_id", "src_customer_id")
        | ~same("item_id", "src_stock_code")
        | ~same("invoice", "src_invoice")
        | ~same("stock_code", "src_stock_code")
        | ~same("description", "src_description")
        | ~same("quantity", "src_quantity")
        | ~same("price", "src_price")
        | (F.col("event_type") != "purchase")
    )
    assert mismatched.count() == 0
    null_user = json.loads(encoded.where(F.col("customer_id").isNull()).first().value)
    assert "kullanici_id" in null_user and null_user["kullanici_id"] is None


def test_landing_outcomes_account_for_every_record(spark):
    df = tables.read_messages(spark, data_dir("odd"))
    outcomes = envelope.landing_outcomes(df)
    counts = {r.outcome: r.n for r in outcomes.groupBy("outcome").agg(F.sum("records").alias("n")).collect()}
    assert sum(counts.values()) == df.count()
    assert counts["accepted"] == envelope.silver_events(df).count()
    assert counts["repeat"] > 0 and counts["not_json"] > 0


def test_only_a_whole_object_is_a_message(spark):
    good = message()
    bad = [good + " garbage", good + good, good + "}", good + "," + good, good + ',"end"', "[" + good + "]", "", "7"]
    rows = parsed(spark, [good, " " + good + "\n", *bad])
    assert [rows[i].parse_ok for i in range(len(rows))] == [True, True] + [False] * len(bad)


def test_text_of_another_json_type_is_null(spark):
    rows = parsed(spark, [
        message(ilgili_id=40318, olay_tipi=True, kullanici_id={"a": 1}, raw={"Description": {"k": 2}, "Invoice": 7}),
        message(kullanici_id=100), message().replace('"kullanici_id": "7"', '"kullanici_id": 1e3'),
    ])
    assert (rows[0].item_id, rows[0].event_type, rows[0].user_id, rows[0].description, rows[0].invoice) == (None,) * 5
    assert (rows[1].user_id, rows[2].user_id) == ("100", "1000")
