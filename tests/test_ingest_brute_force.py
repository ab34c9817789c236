"""Raw CSV ingestion equals a line-by-line Python parse of the same files."""

import datetime as dt
import decimal
import re

import pytest

from cartlens.schema import EVENT_COLUMNS
from cartlens.sources.csv_lines import ingest_event_lines

UTC_TEXT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC")
ISO_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}([+-]\d{2}:\d{2}|Z)")
INT_TEXT = re.compile(r"-?\d{1,19}")
PRICE_TEXT = re.compile(r"-?\d+(\.\d{1,2})?")


def split_line(line):
    """Split on commas outside double quotes; a field wrapped in quotes loses them ("" -> ")."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def parse_time(text):
    try:
        if UTC_TEXT.fullmatch(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S UTC")
        if ISO_TEXT.fullmatch(text):
            t = dt.datetime.strptime(text.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S.%f%z")
            return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:  # a well-formed text naming no real instant, e.g. month 13
        return None
    return None


def parse_long(text):
    if INT_TEXT.fullmatch(text):
        v = int(text)
        if -(2**63) <= v < 2**63:
            return v
    return None


def parse_price(text):
    if PRICE_TEXT.fullmatch(text):
        v = decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
        if abs(v) < 10**8:
            return v
    return None


def brute_force(rows):
    files = {}
    for name, no, line in rows:
        files.setdefault(name, []).append((no, line))
    valid, rejected = [], []
    for name, body in files.items():
        body.sort()
        lines = dict(body)
        header = lines.get(1, "").lstrip("﻿")
        names = split_line(header)
        ok = 1 in lines and len(names) == 9 and sorted(names) == sorted(EVENT_COLUMNS)
        for no, line in body:
            if no == 1:
                if not ok:
                    rejected.append((name, no))
                continue
            text = line.lstrip("﻿") if line.startswith("﻿") else line
            if text == "" or text == header:
                continue
            if not ok:
                rejected.append((name, no))
                continue
            fields = split_line(text)
            if len(fields) != 9:
                rejected.append((name, no))
                continue
            cell = dict(zip(names, fields))
            row = (
                parse_time(cell["event_time"]),
                cell["event_type"] or None,
                parse_long(cell["product_id"]),
                parse_long(cell["category_id"]),
                cell["category_code"] or None,
                cell["brand"] or None,
                parse_price(cell["price"]),
                parse_long(cell["user_id"]),
                cell["user_session"] or None,
            )
            required = (row[0], row[1], row[2], row[3], row[6], row[7], row[8])
            if any(v is None for v in required):
                rejected.append((name, no))
            else:
                valid.append((name, no, *row))
    return sorted(valid), sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_a_line_by_line_parse(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/event_csv_lines.parquet")
    events, rejected = ingest_event_lines(lines)
    want_valid, want_rejected = brute_force([tuple(r) for r in lines.collect()])
    got_valid = sorted(tuple(r) for r in events.collect())
    got_rejected = sorted((r.file_name, r.line_no) for r in rejected.collect())
    assert len(got_valid) == len(want_valid)
    assert got_valid == want_valid
    assert got_rejected == want_rejected
