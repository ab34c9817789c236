"""Parsing raw event CSV lines: header binding, quoting, validation and quarantine."""

import os
import datetime as dt
import decimal

import pytest

from cartlens.sources.csv_lines import field_count, ingest_event_lines, read_event_lines
from cartlens.sources.files import read_csv_inferred, read_events_csv, read_raw_lines

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
REORDERED = "user_session,event_time,event_type,price,product_id,category_id,category_code,brand,user_id"
GOOD = "2024-10-01 09:15:04 UTC,view,1001,2221757191809645052,a.b,acme,12.50,510000001,s-1"


def lines_df(spark, files):
    """Raw lines as (file_name, line_no, line); the event content is made up for the tests."""
    rows = [(name, i + 1, text) for name, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x ""y"", z",1',), ("",), ("a,,",)], "line string")
    assert [r[0] for r in df.select(field_count(df.line)).collect()] == [3, 2, 1, 3]


def test_valid_lines_bind_by_header_names(spark):
    files = {
        "a.csv": ["﻿" + HEADER, GOOD, "", HEADER, GOOD],
        "b.csv": [REORDERED, 's-2,2024-10-01T03:15:04.000-06:00,cart,-3,77,5,"x,y",,9'],
    }
    events, rejected = ingest_event_lines(lines_df(spark, files))
    got = sorted(tuple(r) for r in events.collect())
    assert rejected.count() == 0
    assert got[0][:2] == ("a.csv", 2) and got[1][:2] == ("a.csv", 5)
    b = got[2]
    assert b[:2] == ("b.csv", 2)
    assert b[2] == dt.datetime(2024, 10, 1, 9, 15, 4)
    assert (b[3], b[4], b[5], b[6], b[7], b[8], b[9], b[10]) == (
        "cart", 77, 5, "x,y", None, decimal.Decimal("-3.00"), 9, "s-2",
    )


@pytest.mark.parametrize(
    "line, reason",
    [
        ("junk,view,1,2,a,b,1.00,3,s", "bad_event_time"),
        (",view,1,2,a,b,1.00,3,s", "bad_event_time"),
        ("2024-10-01 09:15:04 UTC,,1,2,a,b,1.00,3,s", "empty_event_type"),
        ("2024-10-01 09:15:04 UTC,view,1x,2,a,b,1.00,3,s", "bad_product_id"),
        ("2024-10-01 09:15:04 UTC,view,1,99999999999999999999,a,b,1.00,3,s", "bad_category_id"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,12.505,3,s", "bad_price"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,1e3,3,s", "bad_price"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,abc,3,s", "bad_price"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,1.00,,s", "bad_user_id"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,1.00,3,", "empty_user_session"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,1.00,3", "field_count"),
        ("2024-10-01 09:15:04 UTC,view,1,2,a,b,1.00,3,s,extra", "field_count"),
    ],
)
def test_invalid_lines_are_quarantined_with_a_reason(spark, line, reason):
    events, rejected = ingest_event_lines(lines_df(spark, {"f.csv": [HEADER, line]}))
    assert events.count() == 0
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(2, reason)]


def test_accepted_price_forms(spark):
    prices = ["12.5", "12", "-12.50", "0.00"]
    body = [HEADER] + [GOOD.replace("12.50", p) for p in prices]
    events, _ = ingest_event_lines(lines_df(spark, {"f.csv": body}))
    got = [r.price for r in events.orderBy("line_no").collect()]
    assert got == [decimal.Decimal(x) for x in ("12.50", "12.00", "-12.50", "0.00")]


def test_a_file_with_a_bad_header_is_rejected_whole(spark):
    files = {"bad.csv": [HEADER.replace("brand", "maker"), GOOD, GOOD], "ok.csv": [HEADER, GOOD]}
    events, rejected = ingest_event_lines(lines_df(spark, files))
    assert [r.file_name for r in events.collect()] == ["ok.csv"]
    bad = sorted((r.line_no, r.reason) for r in rejected.collect())
    assert bad == [(1, "bad_header"), (2, "bad_header"), (3, "bad_header")]


def test_lenient_scan_keeps_rows_with_null_cells(spark):
    body = [HEADER, GOOD.replace("12.50", "abc"), "2024-10-01 09:15:04 UTC,view,1", GOOD + ",extra"]
    out = read_event_lines(lines_df(spark, {"f.csv": body})).orderBy("line_no").collect()
    assert [r.price for r in out] == [None, None, decimal.Decimal("12.50")]
    assert out[1].product_id == 1 and out[1].user_session is None


def test_lenient_scan_fails_on_a_header_missing_a_column(spark):
    body = [HEADER.replace(",brand", ""), GOOD]
    with pytest.raises(Exception, match="header lacks an event column"):
        read_event_lines(lines_df(spark, {"f.csv": body})).collect()


def test_raw_files_are_numbered_per_file(spark, scratch):
    for name, body in {"x.csv": [HEADER, GOOD, "", GOOD], "y.csv": [REORDERED]}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    raw = sorted(tuple(r) for r in read_raw_lines(spark, scratch).collect())
    assert [(os.path.basename(f), n) for f, n, _ in raw] == [("x.csv", 1), ("x.csv", 2), ("x.csv", 3), ("x.csv", 4), ("y.csv", 1)]
    typed = read_events_csv(spark, scratch).collect()
    assert sorted(r.line_no for r in typed) == [2, 4]


def test_inferred_scan_types_columns_from_the_data(spark, scratch):
    with open(f"{scratch}/e.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER, GOOD, GOOD.replace("1001", "1002")]) + "\n")
    df = read_csv_inferred(spark, f"{scratch}/e.csv")
    types = dict(df.dtypes)
    assert types["product_id"] in ("int", "bigint") and types["price"] == "double"
    assert types["category_id"] == "bigint" and df.count() == 2


def test_files_with_other_column_orders_and_equal_names_keep_their_columns(spark, scratch):
    def turned(line):
        return ",".join(reversed(line.split(",")))

    for folder, lines in (("a", [HEADER, GOOD]), ("b", [turned(HEADER), turned(GOOD), turned(GOOD)])):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/e.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    inferred = read_csv_inferred(spark, f"{scratch}/*/e.csv")
    assert inferred.count() == 3 and inferred.distinct().count() == 1
    assert dict(inferred.dtypes)["price"] == "double" and dict(inferred.dtypes)["event_type"] == "string"
    typed = read_events_csv(spark, f"{scratch}/*")
    assert typed.count() == 3 and typed.drop("file_name", "line_no").distinct().count() == 1
    assert sorted(r.line_no for r in typed.collect()) == [2, 2, 3]
