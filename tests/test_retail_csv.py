"""The CSV export of invoice lines comes back as it was. All lines are made up for the tests."""

import datetime as dt
import decimal

import pytest

from emporium.schemas import RETAIL_LINE_SCHEMA
from emporium.sources import retail_csv, tables

TEXTS = [
    None, "", " ", " lead", "trail\t", "a,b", 'say "hi"', '"', '""', '"",""', "a\nb", "a\r\nb", "\r", "\n", "\\", 'a\\"b', "a\\",
    "#note", "null", "NULL", "007", "-", "É ﬂ 𝄞", "﻿", "\x00", "\x01x", "\u0085", "'", ',",\n"',
]


@pytest.fixture
def lines(spark):
    # The hour of 5:30 and 6:30 UTC reads alike in New York on this day.
    start = dt.datetime(2025, 11, 2, 5, 30, tzinfo=dt.timezone.utc)
    rows = [
        (text, text or "", text, i if i % 3 else None, start + dt.timedelta(hours=i % 3, microseconds=i), decimal.Decimal(i) / 100, text, text)
        for i, text in enumerate(TEXTS)
    ]
    return spark.createDataFrame(rows + rows[:3], RETAIL_LINE_SCHEMA)


@pytest.mark.parametrize("files,lines_per_file", [(1, 10**6), (5, 10**6), (2, 3)])
def test_every_value_survives(spark, lines, tmp_path, files, lines_per_file):
    path = str(tmp_path / "export")
    zone = spark.conf.get("spark.sql.session.timeZone")
    retail_csv.export_retail_lines(lines.repartition(files), path, lines_per_file)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = tables.read_retail_lines(spark, path, fmt="csv")
        assert got.count() == len(TEXTS) + 3
        assert got.exceptAll(lines).isEmpty() and lines.exceptAll(got).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_file_format(spark, lines, tmp_path):
    path = tmp_path / "export"
    retail_csv.export_retail_lines(lines.where("quantity is null and description = ''").unionByName(lines.where("quantity = 5")), str(path))
    found = sorted("".join(file.read_text().splitlines()[1:]) for file in path.glob("part-*"))
    assert [line for line in found if line] == ['"a,b","a,b","a,b",5,2025-11-02T07:30:00.000005Z,0.05,"a,b","a,b"']


def test_a_line_that_does_not_fit_is_an_error(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("invoice,stock_code,description,quantity,invoice_ts,price,customer_id,country\n1,2,x,six,,1.0,,UK\n")
    with pytest.raises(Exception, match="six|MALFORMED"):
        retail_csv.import_retail_lines(spark, str(tmp_path)).collect()
