"""The shop's CSV export of invoice lines.

UTF-8 with commas and a header line. Text holding a comma, quote or line
break stands in double quotes, and quotes inside it are doubled. An empty
field is null, and ``""`` is empty text. Times carry their offset from UTC, so
they don't depend on a session's time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.schemas import RETAIL_LINE_SCHEMA

# A file is read by one task, as a quoted line break can't be told from the end of a line without reading from the start.
LINES_PER_FILE = 1_000_000

FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_retail_lines(lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write invoice lines as CSV files of at most ``lines_per_file`` lines into the new folder ``path``."""
    lines.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=lines_per_file).csv(path)


def import_retail_lines(spark: SparkSession, path: str, schema: StructType = RETAIL_LINE_SCHEMA) -> DataFrame:
    """Read exported invoice lines with a declared schema, every value as it was.

    A line that doesn't fit the schema is an error, so no value is lost or
    moved to another column without notice.
    """
    # Spark also takes text equal to its mark for null as null. No text equals a mark made for this one read.
    options = {**FORMAT, "nullValue": uuid.uuid4().hex, "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)
