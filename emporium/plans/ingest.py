"""Batch jobs over the landed messages and the retail lines.

Each job takes a Spark session and the folder holding the input tables
and returns a DataFrame. The SQL constants state the same results in
DuckDB's dialect over the input tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import arrivals, envelope
from emporium.sources import landing, retail_csv, tables
from emporium.workspace import run_folder

# Parsed form of every landed record (DuckDB). Fields keep their JSON type
# rules: a quantity must be a JSON integer, a price a JSON number, the
# timestamp exact yyyy-MM-ddTHH:mm:ss.SSS text read as UTC.
PARSED_MESSAGES_SQL = r"""
SELECT record_id, source, arrival_ts, value,
       j IS NOT NULL AS parse_ok,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
            THEN timezone('UTC', try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%g'))
       END AS event_ts,
       json_extract_string(j, '$.kullanici_id') AS user_id,
       json_extract_string(j, '$.olay_tipi') AS event_type,
       json_extract_string(j, '$.ilgili_id') AS item_id,
       json_extract_string(j, '$.raw_data.Invoice') AS invoice,
       json_extract_string(j, '$.raw_data.StockCode') AS stock_code,
       json_extract_string(j, '$.raw_data.Description') AS description,
       CASE WHEN json_type(j, '$.raw_data.Quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.raw_data.Quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(j, '$.raw_data.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(j, '$.raw_data.Price') AS DECIMAL(18,4)) END AS price,
       json_extract_string(j, '$.raw_data.Country') AS country
FROM (
  SELECT *, CASE WHEN regexp_matches(value, '^[ \t\r\n]*[{]') AND json_valid(value)
                 THEN CAST(value AS JSON) END AS j
  FROM event_messages
) m
"""

# Records that pass the Silver filters, before repeats are removed.
VALID_EVENTS_SQL = f"""
SELECT record_id, source, arrival_ts, event_ts, user_id, event_type, item_id, invoice, stock_code,
       description, quantity, price, CAST(quantity * price AS DECIMAL(29,4)) AS amount,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, country
FROM ({PARSED_MESSAGES_SQL}) p
WHERE parse_ok AND event_ts IS NOT NULL AND user_id IS NOT NULL
  AND event_type IS NOT NULL AND item_id IS NOT NULL
"""

SILVER_EVENTS_SQL = f"""
SELECT DISTINCT event_ts, user_id, event_type, item_id, invoice, stock_code, description,
       quantity, price, amount, event_date
FROM ({VALID_EVENTS_SQL}) v
"""

PARSE_MESSAGES_SQL = f"""
SELECT record_id, parse_ok, event_ts, user_id, event_type, item_id, invoice, stock_code,
       description, quantity, price
FROM ({PARSED_MESSAGES_SQL}) p
"""

REJECTED_MESSAGES_SQL = f"""
SELECT record_id, arrival_ts,
       CASE WHEN NOT parse_ok THEN 'not_json'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN event_type IS NULL THEN 'no_event_type'
            ELSE 'no_item' END AS reason,
       value
FROM ({PARSED_MESSAGES_SQL}) p
WHERE NOT parse_ok OR event_ts IS NULL OR user_id IS NULL OR event_type IS NULL OR item_id IS NULL
"""

SILVER_WITH_COUNTRY_SQL = f"""
SELECT DISTINCT event_ts, user_id, event_type, item_id, invoice, stock_code, description,
       quantity, price, amount, event_date, country
FROM ({VALID_EVENTS_SQL}) v
"""

BRONZE_AS_OF_SQL = """
SELECT record_id, source, arrival_ts, value FROM event_messages
WHERE arrival_ts <= TIMESTAMPTZ '2025-10-15 00:00:00+00'
"""

INGEST_COUNTS_SQL = """
SELECT minute_start, messages,
       CAST(SUM(messages) OVER (ORDER BY minute_start) AS BIGINT) AS running_total
FROM (
  SELECT timezone('UTC', date_trunc('minute', arrival_ts AT TIME ZONE 'UTC')) AS minute_start,
         CAST(COUNT(*) AS BIGINT) AS messages
  FROM event_messages GROUP BY 1
) m
"""

LATE_ARRIVALS_SQL = f"""
SELECT record_id, event_ts, arrival_ts, watermark_ts,
       (epoch_us(watermark_ts) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM (
  SELECT record_id, event_ts, arrival_ts,
         MAX(event_ts) OVER (ORDER BY arrival_ts, record_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE
           AS watermark_ts
  FROM ({VALID_EVENTS_SQL}) v
) w
WHERE event_ts < watermark_ts
"""

SILVER_STREAM_REQUIRED_ROWS_SQL = f"""
SELECT DISTINCT event_ts, user_id, event_type, item_id, invoice, stock_code, description, quantity, price,
       CAST(quantity * price AS DECIMAL(29,4)) AS amount, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (
  SELECT *, MAX(event_ts) OVER (ORDER BY arrival_ts, record_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ({PARSED_MESSAGES_SQL}) p
) o
WHERE parse_ok AND user_id IS NOT NULL AND event_type IS NOT NULL AND item_id IS NOT NULL
  AND event_ts >= COALESCE(latest - INTERVAL 10 MINUTE, event_ts)
"""

RETAIL_CSV_IMPORT_SQL = "SELECT * FROM retail_lines"

LINE_AMOUNT_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       CAST(quantity * price AS DECIMAL(21,2)) AS amount
FROM retail_lines
"""

LANDING_QUALITY_SQL = f"""
SELECT arrival_date, outcome, CAST(COUNT(*) AS BIGINT) AS records
FROM (
  SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
         CASE WHEN row_number() OVER (
                PARTITION BY event_ts, user_id, event_type, item_id, invoice, stock_code, description,
                             quantity, price, amount, event_date
                ORDER BY arrival_ts, record_id) = 1 THEN 'accepted' ELSE 'repeat' END AS outcome
  FROM ({VALID_EVENTS_SQL}) v
  UNION ALL
  SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE), reason FROM ({REJECTED_MESSAGES_SQL}) r
) o
GROUP BY 1, 2
"""

# Default instant for the as-of view of the landing table.
DEFAULT_AS_OF = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, type, filter and deduplicate every landed message into Silver."""
    return envelope.silver_events(tables.read_messages(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed record parsed and flattened, before any filtering."""
    parsed = envelope.parse_envelope(tables.read_messages(spark, data_dir))
    return parsed.select("record_id", "parse_ok", *envelope.PARSED_COLUMNS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of records Silver rejects, with the first rule broken.

    The quarantine is written as a table in the run folder and read back,
    so the returned rows are the stored ones.
    """
    rejected = envelope.rejected_messages(tables.read_messages(spark, data_dir))
    path = run_folder(spark, "quarantine")
    tables.write_table(rejected, path)
    return tables.read_layer(spark, path)


def silver_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over messages written before and after ``Country`` was added."""
    return envelope.silver_events(tables.read_messages(spark, data_dir), with_country=True)


def bronze_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The append-only landing table as it stood at ``as_of``."""
    return arrivals.read_as_of(tables.read_messages(spark, data_dir), as_of)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages per arrival minute, with a running total."""
    return arrivals.ingest_counts(tables.read_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that arrive behind a 10-minute event-time watermark."""
    return arrivals.late_arrivals(envelope.valid_events(tables.read_messages(spark, data_dir)))


def silver_stream_required_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that the stream must hold, however its input is cut into micro-batches."""
    return arrivals.required_events(tables.read_messages(spark, data_dir))


def retail_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoice lines as the shop does, as CSV, and read the export."""
    path = run_folder(spark, "retail-csv")
    retail_csv.export_retail_lines(tables.retail_lines(spark, data_dir), path)
    return tables.read_retail_lines(spark, path, fmt="csv")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail lines with ``amount = quantity x price``."""
    return envelope.line_amount(tables.retail_lines(spark, data_dir))


# Messages per landed file; with a consumer cap of k files per trigger, at
# most k times this many messages reach one micro-batch.
MESSAGES_PER_FILE = 10_000


def retail_lines_to_messages(spark: SparkSession, data_dir: str,
                             max_records_per_file: int = MESSAGES_PER_FILE) -> DataFrame:
    """Encode retail lines as messages and publish them to a landing folder.

    Lines are read with the declared schema, encoded, and written to a new
    landing folder as JSON lines of at most ``max_records_per_file``
    messages each; the returned messages are read back from that folder.
    """
    lines = tables.retail_lines(spark, data_dir)
    target = run_folder(spark, "landing")
    messages = envelope.encode_envelope(lines).select("value")
    landing.publish_messages(messages, target, max_records_per_file=max_records_per_file)
    return landing.read_landing(spark, target)


def landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: records accepted into Silver, re-sent repeats and
    rejects by reason. Counts add up to the landed records of the day."""
    return envelope.landing_outcomes(tables.read_messages(spark, data_dir))
