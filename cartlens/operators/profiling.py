"""Profile of any table: size, missing values, cardinality and skew.

Each profile is one aggregation pass over the table (plus one distinct count
for duplicates), whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.prepare import equal_rows_together

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 8,
}


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, decimal and floating columns are numeric; all others categorical."""
    return isinstance(dtype, _NUMERIC)


def _missing(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _cell_bytes(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(c).cast("bigint"), F.lit(0).cast("bigint"))
    if isinstance(field.dataType, T.BinaryType):
        return F.coalesce(F.length(c).cast("bigint"), F.lit(0).cast("bigint"))
    width = next((w for t, w in _FIXED_WIDTH.items() if isinstance(field.dataType, t)), 8)
    return F.when(c.isNotNull(), F.lit(width).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def column_measures(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``size_bytes`` and, for column ``i``, missing values ``m{i}`` and, if numeric, skewness ``s{i}``.

    Measures that a caller doesn't select are not computed.
    """
    fields = df.schema.fields
    size = sum((F.sum(_cell_bytes(f)) for f in fields), F.lit(0).cast("bigint"))
    aggs = [F.count(F.lit(1)).alias("rows"), size.alias("size_bytes")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f)).alias(f"m{i}"))
        if is_numeric(f.dataType):
            x = F.col(f.name).cast("double")
            aggs.append(F.when(F.var_pop(x) > 0, F.skewness(x)).alias(f"s{i}"))
    return df.agg(*aggs)


def profile_overview(df: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """One row: rows, columns, missing cells and share, duplicate rows, logical bytes, column kinds.

    ``measures`` are the ``column_measures`` of the table, if the caller has them already.
    """
    fields = df.schema.fields
    ncols = len(fields)
    numeric = sum(1 for f in fields if is_numeric(f.dataType))
    missing = sum((F.col(f"m{i}") for i in range(ncols)), F.lit(0).cast("bigint"))
    distinct_rows = equal_rows_together(df).distinct().agg(F.count(F.lit(1))).scalar()
    measures = column_measures(df) if measures is None else measures
    return measures.select("rows", missing.alias("missing_cells"), "size_bytes").select(
        F.col("rows").cast("bigint"),
        F.lit(ncols).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint"),
        F.try_divide(F.col("missing_cells").cast("double"), F.col("rows") * F.lit(float(ncols))).alias("missing_share"),
        (F.col("rows") - distinct_rows).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.lit(numeric).cast("int").alias("numeric_columns"),
        F.lit(ncols - numeric).cast("int").alias("categorical_columns"),
    )


def _unpivot(one_row: DataFrame, per_column: list[F.Column]) -> DataFrame:
    """Turn one wide row into one row per column, keeping table order."""
    return one_row.select(F.inline(F.array(*per_column)))


def profile_missing(df: DataFrame) -> DataFrame:
    """Count and share of missing values (null, or NaN for floating columns) per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    rows = F.col("__rows")
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
            F.try_divide(F.col(f"m{i}").cast("double"), rows.cast("double")).alias("missing_share"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(wide, entries)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column: (position, distinct_values).

    Cells are unpivoted into narrow (position, value as text) pairs and made
    distinct once, instead of expanding every row once per column with all its
    columns; equal values have equal text, so the counts are exact.
    """
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.col(f.name).cast("string").alias("value"))
                    for i, f in enumerate(df.schema.fields)
                ]
            )
        )
    )
    return cells.where(F.col("value").isNotNull()).distinct().groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )


# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimates well inside a 5% error.
DISTINCT_RSD = 0.01


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values per column: (position, distinct_values), in one pass.

    Each cell becomes (column position, 64-bit hash of the value) and one
    HyperLogLog++ sketch is kept per position, so the aggregation state stays
    one sketch per group however many columns the table has.
    """
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.when(F.col(f.name).isNotNull(), F.xxhash64(F.col(f.name))).alias("h"),
                    )
                    for i, f in enumerate(df.schema.fields)
                ]
            )
        )
    )
    return cells.groupBy("position").agg(F.approx_count_distinct("h", rsd).alias("distinct_values"))


def profile_distribution(
    df: DataFrame, skew_threshold: float = 1.0, cardinality_threshold: int = 50, approx: bool = False
) -> DataFrame:
    """Distinct values and skewness per column, with skew and cardinality flags.

    Distinct values are exact, or HyperLogLog++ estimates with ``approx`` (one
    pass, no shuffle of values).  Skewness is the population skewness of
    numeric columns taken as doubles, null where the variance is 0 and for
    other columns.
    """
    fields = df.schema.fields
    numeric = [i for i, f in enumerate(fields) if is_numeric(f.dataType)]
    aggs = [F.lit(0).alias("__none")]
    for i in numeric:
        x = F.col(fields[i].name).cast("double")
        aggs.append(F.when(F.var_pop(x) > 0, F.skewness(x)).alias(f"s{i}"))
    skews = df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        (F.col(f"s{i}") if i in numeric else F.lit(None).cast("double")).alias("skewness"),
                    )
                    for i in range(len(fields))
                ]
            )
        )
    )
    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("position") + 1)
    is_num = F.element_at(F.array(*[F.lit(is_numeric(f.dataType)) for f in fields]), F.col("position") + 1)
    counts = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    counted = approx_distinct_counts(df) if approx else distinct_counts(df)
    return (
        skews.join(counted, "position", "left")
        .orderBy("position")
        .select(
            names.alias("column_name"),
            counts.alias("distinct_values"),
            F.col("skewness"),
            F.coalesce(F.abs(F.col("skewness")) > F.lit(skew_threshold), F.lit(False)).alias("is_skewed"),
            (~is_num & (counts > F.lit(cardinality_threshold))).alias("high_cardinality"),
        )
    )


def column_types(df: DataFrame) -> DataFrame:
    """Column name and DDL type name, in table order."""
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"))
        for f in df.schema.fields
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*entries)))


def data_profile(
    df: DataFrame, skew_threshold: float = 1.0, cardinality_threshold: int = 50, measures: DataFrame | None = None
) -> DataFrame:
    """Per column: type, missing values, distinct values, skewness and flags.

    Missing counts and skewness come from one aggregation pass and distinct
    values from one pass over the unpivoted cells: two scans of the table, or
    one if the caller has its ``column_measures`` already.
    """
    fields = df.schema.fields
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
            F.try_divide(F.col(f"m{i}").cast("double"), F.col("rows").cast("double")).alias("missing_share"),
            (F.col(f"s{i}") if is_numeric(f.dataType) else F.lit(None).cast("double")).alias("skewness"),
            F.lit(is_numeric(f.dataType)).alias("numeric"),
        )
        for i, f in enumerate(fields)
    ]
    measures = column_measures(df) if measures is None else measures
    per_column = _unpivot(measures, entries)
    counts = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return (
        per_column.join(distinct_counts(df), "position", "left")
        .orderBy("position")
        .select(
            "column_name",
            "spark_type",
            "missing",
            "missing_share",
            counts.alias("distinct_values"),
            "skewness",
            F.coalesce(F.abs(F.col("skewness")) > F.lit(skew_threshold), F.lit(False)).alias("is_skewed"),
            (~F.col("numeric") & (counts > F.lit(cardinality_threshold))).alias("high_cardinality"),
        )
    )


# --- DuckDB check queries over the event table ---------------------------------

_EVENT_COLUMNS_SQL = (
    ("event_time", "timestamp", False),
    ("event_type", "string", False),
    ("product_id", "bigint", True),
    ("category_id", "bigint", True),
    ("category_code", "string", False),
    ("brand", "string", False),
    ("price", "decimal(10,2)", True),
    ("user_id", "bigint", True),
    ("user_session", "string", False),
)


def _cell_bytes_sql(name: str, ddl: str) -> str:
    return f"coalesce(strlen({name}), 0)" if ddl == "string" else f"CASE WHEN {name} IS NULL THEN 0 ELSE 8 END"


PROFILE_OVERVIEW_SQL = f"""
WITH m AS (SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS distinct_rows,
             {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c, _, _ in _EVENT_COLUMNS_SQL)} AS missing_cells,
             sum({" + ".join(_cell_bytes_sql(c, t) for c, t, _ in _EVENT_COLUMNS_SQL)}) AS size_bytes
      FROM shop_events)
SELECT rows, 9 AS columns, missing_cells,
       CASE WHEN rows = 0 THEN NULL ELSE CAST(missing_cells AS DOUBLE) / (rows * 9) END AS missing_share,
       rows - distinct_rows AS duplicate_rows, CAST(coalesce(size_bytes, 0) AS BIGINT) AS size_bytes,
       4 AS numeric_columns, 5 AS categorical_columns
FROM m
"""

PROFILE_MISSING_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END "
    f"AS missing_share FROM shop_events"
    for i, (c, _, _) in enumerate(_EVENT_COLUMNS_SQL)
)


def _distribution_sql(name: str, numeric: bool) -> str:
    if not numeric:
        return (
            f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values, "
            f"CAST(NULL AS DOUBLE) AS skewness, false AS is_skewed, count(DISTINCT {name}) > 50 AS high_cardinality "
            f"FROM shop_events"
        )
    x = f"CAST({name} AS DOUBLE)"
    mu = f"(SELECT avg({x}) FROM shop_events)"
    skew = (
        f"CASE WHEN avg(({x} - mu) * ({x} - mu)) > 0 THEN avg(({x} - mu) * ({x} - mu) * ({x} - mu)) "
        f"/ pow(avg(({x} - mu) * ({x} - mu)), 1.5) END"
    )
    return (
        f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values, {skew} AS skewness, "
        f"coalesce(abs({skew}) > 1, false) AS is_skewed, false AS high_cardinality "
        f"FROM (SELECT {name}, {mu} AS mu FROM shop_events)"
    )


PROFILE_DISTRIBUTION_SQL = " UNION ALL ".join(_distribution_sql(c, num) for c, _, num in _EVENT_COLUMNS_SQL)

DATA_PROFILE_SQL = f"""
WITH mi AS ({PROFILE_MISSING_SQL}), di AS ({PROFILE_DISTRIBUTION_SQL}),
ty AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t, _ in _EVENT_COLUMNS_SQL)}) v(column_name, spark_type))
SELECT ty.column_name, ty.spark_type, mi.missing, mi.missing_share, di.distinct_values, di.skewness,
       di.is_skewed, di.high_cardinality
FROM ty JOIN mi ON mi.column_name = ty.column_name JOIN di ON di.column_name = ty.column_name
ORDER BY mi.position
"""
