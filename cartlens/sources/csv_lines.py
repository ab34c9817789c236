"""Typed events from raw event CSV files, one physical line per row.

Input is a DataFrame of ``(file_name, line_no, line)``, as produced by
``cartlens.sources.files.read_raw_lines`` from landed files.  Each file's first
line is its header, and data lines bind their fields by the header's column
names, so files whose columns come in another order parse correctly (Spark's
own CSV reader binds by position).  A line is split into fields by one regular
expression pass, once per line, so all parsing stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.schema import EVENT_COLUMNS

_BOM = "\ufeff"
_N = len(EVENT_COLUMNS)
# One CSV field per match, on the line with a comma put in front: the comma,
# then plain characters and double-quoted stretches ("" is an escaped quote
# inside them) up to the next comma outside quotes.  An unclosed quote runs to
# the end of the line.  Possessive repeats keep long fields off the stack.
_FIELD = r',((?:[^",]++|"(?:[^"]++|"")*+(?:"|$))*+)'

# Accepted event time texts: "2024-10-01 09:15:04 UTC" and ISO 8601 with
# milliseconds and an offset, "2024-10-01T03:15:04.000-06:00".
_UTC_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}([+-]\d{2}:\d{2}|Z)$"
_INT_TEXT = r"^-?\d{1,19}$"
_PRICE_TEXT = r"^-?\d+(\.\d{1,2})?$"

# Reasons a line is sent to quarantine, checked in this order.
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
REASON_CHECKS = (
    ("event_time", "bad_event_time"),
    ("event_type", "empty_event_type"),
    ("product_id", "bad_product_id"),
    ("category_id", "bad_category_id"),
    ("price", "bad_price"),
    ("user_id", "bad_user_id"),
    ("user_session", "empty_user_session"),
)


def strip_bom(c: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(c, "^" + _BOM, "")


def _unquote(f: Column) -> Column:
    """The text of a field that quotes wrap as a whole; any other field as written."""
    inside = F.substring(f, F.lit(2), F.length(f) - 2)
    wrapped = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    whole = wrapped & ~F.contains(F.replace(inside, F.lit('""'), F.lit("")), F.lit('"'))
    return F.when(whole, F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(line: Column) -> Column:
    """All CSV fields of a line as an array of strings, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    return F.size(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))


def parse_event_time(text: Column) -> Column:
    """Either accepted time text to its UTC instant; null for anything else."""
    return (
        F.when(text.rlike(_UTC_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss 'UTC'")))
        .when(text.rlike(_ISO_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))
    )


def parse_long(text: Column) -> Column:
    """A decimal integer that fits a bigint; null otherwise."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """An optionally negative amount with at most two decimals, as decimal(10,2)."""
    return F.when(text.rlike(_PRICE_TEXT), text.try_cast("decimal(10,2)"))


def _blank_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def _headers(lines: DataFrame) -> DataFrame:
    """Each file's header line (line 1, byte-order mark dropped) and its field positions.

    ``header_ok`` holds when the header names exactly the nine event columns, in
    any order; ``header_complete`` when it names all nine, perhaps among others.
    """
    head = lines.where(F.col("line_no") == 1).select("file_name", strip_bom(F.col("line")).alias("header"))
    named = head.select("file_name", "header", split_fields(F.col("header")).alias("names"))
    names = F.col("names")
    exact = (F.size(names) == _N) & (
        F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(EVENT_COLUMNS)])
    )
    complete = F.lit(True)
    for c in EVENT_COLUMNS:
        complete = complete & F.array_contains(names, F.lit(c))
    positions = [F.array_position(names, F.lit(c)).cast("int").alias(f"pos_{c}") for c in EVENT_COLUMNS]
    return named.select(
        "file_name", "header", exact.alias("header_ok"), complete.alias("header_complete"), *positions
    )


def bind_lines(lines: DataFrame, lenient: bool = False, header_lines: DataFrame | None = None) -> DataFrame:
    """Attach each data line's raw field texts, bound by the header's column names.

    Output columns: file_name, line_no, line, header_ok, n_fields and one text
    column per event column (``raw_<name>``).  Header lines, repeats of the
    header and blank lines are left out, but for files with a bad header unless
    ``lenient``.  The header table has one row per
    file; adaptive execution broadcasts it when its measured size allows.
    ``header_lines`` supplies the files' first lines when they are not all in
    ``lines`` (a stream whose files arrive over several batches).
    """
    headers = _headers(lines if header_lines is None else header_lines)
    usable = F.col("header_complete") if lenient else F.col("header_ok")
    body = lines.select("file_name", "line_no", strip_bom(F.col("line")).alias("text"), "line")
    joined = body.join(headers, "file_name", "left")
    skipped = (F.col("text") == F.lit("")) | F.col("text").eqNullSafe(F.col("header"))
    if not lenient:  # files with a bad header are quarantined whole, with blank and repeated lines
        skipped = skipped & F.coalesce(usable, F.lit(False))
    kept = joined.where((F.col("line_no") != 1) & ~skipped)
    # The split is produced by a generator so that it is evaluated once per
    # line: Catalyst does not copy generated columns into later filters.
    split = kept.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(usable, F.lit(False)).alias("header_ok"),
        *[F.col(f"pos_{c}") for c in EVENT_COLUMNS],
        F.explode(F.array(split_fields(F.col("text")))).alias("fields"),
    )
    raw = [
        F.when(F.col("header_ok"), F.try_element_at(F.col("fields"), F.col(f"pos_{c}"))).alias(f"raw_{c}")
        for c in EVENT_COLUMNS
    ]
    return split.select("file_name", "line_no", "line", "header_ok", F.size("fields").alias("n_fields"), *raw)


def _typed(c: str) -> Column:
    text = F.col(f"raw_{c}")
    if c == "event_time":
        return parse_event_time(text).alias(c)
    if c in ("product_id", "category_id", "user_id"):
        return parse_long(text).alias(c)
    if c == "price":
        return parse_price(text).alias(c)
    return _blank_to_null(text).alias(c)


def parse_event_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every data line with its typed cells and the reason it is invalid (null if valid).

    Columns: file_name, line_no, line, the nine event columns, reason.
    """
    bound = bind_lines(lines, header_lines=header_lines)
    typed = bound.select("file_name", "line_no", "line", "header_ok", "n_fields", *[_typed(c) for c in EVENT_COLUMNS])
    reason = F.when(~F.col("header_ok"), F.lit(BAD_HEADER)).when(F.col("n_fields") != _N, F.lit(FIELD_COUNT))
    for c, why in REASON_CHECKS:
        reason = reason.when(F.col(c).isNull(), F.lit(why))
    # As in bind_lines, a generator makes the typed cells and the reason a
    # once-per-line computation that filters on ``reason`` then read.
    row = F.struct(*[F.col(c) for c in ("file_name", "line_no", "line", *EVENT_COLUMNS)], reason.alias("reason"))
    return typed.select(F.inline(F.array(row)))


def _header_lines_of_bad_files(lines: DataFrame) -> DataFrame:
    heads = _headers(lines).where(~F.col("header_ok")).select("file_name")
    return lines.where(F.col("line_no") == 1).join(heads, "file_name", "left_semi").select(
        "file_name", "line_no", "line", F.lit(BAD_HEADER).alias("reason")
    )


def split_parsed(parsed: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed events and the quarantine from the output of ``parse_event_lines``."""
    events = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *EVENT_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return events, rejected.unionByName(_header_lines_of_bad_files(lines))


def ingest_event_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into valid typed events and a quarantine of rejected lines.

    Returns ``(events, quarantine)``.  ``events`` has file_name, line_no and the
    nine event columns; ``quarantine`` has file_name, line_no, line and reason.
    A file whose header does not name the nine columns is rejected whole.
    """
    return split_parsed(parse_event_lines(lines, header_lines), lines)


def read_event_lines(lines: DataFrame, strict_header: bool = True) -> DataFrame:
    """Lenient typed scan: one row per data line, unparseable cells null.

    Lines with too few fields get nulls for the missing ones and extra fields
    are ignored.  With ``strict_header`` a file whose header lacks one of the
    nine column names makes the scan fail.
    """
    bound = bind_lines(lines, lenient=True)
    if strict_header:
        # A filter, so the check runs whatever columns are read.
        missing = F.raise_error(F.concat(F.lit("event file header lacks an event column: "), F.col("file_name")))
        bound = bound.where(F.when(F.col("header_ok"), F.lit(True)).otherwise(missing.cast("boolean")))
    return bound.select("file_name", "line_no", *[_typed(c) for c in EVENT_COLUMNS])


def read_lines_with_schema(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed scan of headed CSV lines with the caller's schema; other columns of the files are ignored.

    One row per line that is neither blank nor equal to its file's header, with its file_name and
    line_no.  Strings are kept as written, empty ones as null; a cell that doesn't fit its type is
    null.  A file whose header lacks a column of the schema makes the scan fail.
    """
    heads = lines.where(F.col("line_no") == 1).select("file_name", strip_bom(F.col("line")).alias("header"))
    heads = heads.withColumn("names", split_fields(F.col("header")))
    body = lines.where(F.col("line_no") != 1).select("file_name", "line_no", strip_bom(F.col("line")).alias("text"))
    body = body.join(heads, "file_name", "left").where((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header")))
    lacking = F.array_except(F.array(*[F.lit(f.name) for f in schema]), F.coalesce("names", F.array().cast("array<string>")))
    failure = F.raise_error(F.concat(F.lit("no column "), F.array_join(lacking, ", "), F.lit(" in "), F.col("file_name")))
    body = body.where(F.when(F.size(lacking) == 0, F.lit(True)).otherwise(failure.cast("boolean")))
    split = body.select("file_name", "line_no", "names", F.explode(F.array(split_fields(F.col("text")))).alias("fields"))

    def cell(field: T.StructField) -> Column:
        text = _blank_to_null(F.try_element_at("fields", F.array_position("names", F.lit(field.name)).cast("int")))
        if isinstance(field.dataType, T.StringType):
            return text.alias(field.name)
        if isinstance(field.dataType, T.LongType):
            return parse_long(text).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return parse_event_time(text).alias(field.name)
        return text.try_cast(field.dataType).alias(field.name)

    return split.select("file_name", "line_no", *[cell(f) for f in schema])
