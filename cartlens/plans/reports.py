"""Report runs: compute, format and write sets of reports.

A report is a small ordered table.  ``format_report`` turns its typed columns
into display text, and ``write_reports`` writes each report as headed CSV,
counting the rows as they are written (``DataFrame.observe``) instead of
running the report a second time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions import count_text, currency_text, percent_text
from cartlens.operators import activity, profiling, sales, sessions
from cartlens.sources.files import write_report

log = logging.getLogger(__name__)


def format_report(
    df: DataFrame,
    currency: Iterable[str] = (),
    percent: Iterable[str] = (),
    counts: Iterable[str] = (),
) -> DataFrame:
    """Every column as display text: money ``$ 1,234.50``, shares ``12.34 %``, counts ``1,234``.

    Other columns are cast to text unchanged.  Row order is kept, so format a
    report after sorting it.
    """
    currency, percent, counts = set(currency), set(percent), set(counts)
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in currency:
            c = currency_text(c)
        elif name in percent:
            c = percent_text(c)
        elif name in counts:
            c = count_text(c)
        cols.append(c.cast("string").alias(name))
    return df.select(*cols)


class ReportInputs:
    """What reports are computed from: the events and two shared aggregates.

    ``totals`` (purchase count and revenue at ``sales.PURCHASE_GRAIN``) feeds
    every purchase report, and ``instants`` (events per whole second and type)
    feeds the hourly and weekday reports.  By default both are lazy
    aggregations of ``events``; a report run stores them once instead.
    """

    def __init__(self, events: DataFrame, totals: DataFrame | None = None, instants: DataFrame | None = None):
        self.events = events
        self.totals = sales.purchase_totals(events) if totals is None else totals
        self.instants = activity.instant_counts(events) if instants is None else instants

    def stored(self, folder: str) -> "ReportInputs":
        """The same inputs with both aggregates written under ``folder`` and read back.

        Writing them to the job's shared folder cuts their lineage: a lost
        executor costs a re-read of a small table, not a rescan of the events.
        """
        spark = self.events.sparkSession
        totals_path, instants_path = f"{folder}/purchase_totals", f"{folder}/instant_counts"
        self.totals.write.mode("overwrite").parquet(totals_path)
        self.instants.write.mode("overwrite").parquet(instants_path)
        return ReportInputs(self.events, spark.read.parquet(totals_path), spark.read.parquet(instants_path))


@dataclass(frozen=True)
class ReportSpec:
    """A named report: how to compute it from report inputs and how to display it."""

    name: str
    build: Callable[..., DataFrame]
    currency: tuple[str, ...] = ()
    percent: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    preview: int = 20
    options: dict = field(default_factory=dict)

    def compute(self, source: DataFrame | ReportInputs) -> DataFrame:
        inputs = source if isinstance(source, ReportInputs) else ReportInputs(source)
        return self.build(inputs, **self.options)

    def display(self, source: DataFrame | ReportInputs) -> DataFrame:
        return format_report(self.compute(source), self.currency, self.percent, self.counts)


# The eight marketing reports, in the order they are written.
INSIGHT_REPORTS = (
    ReportSpec(
        "top_categories",
        lambda i, **o: sales.top_categories_from(i.totals, **o),
        currency=("sales_category", "sales_product"),
        percent=("category_sales_per",),
        counts=("count_purchase_category", "count_purchase_product"),
    ),
    ReportSpec(
        "hourly_activity",
        lambda i, **o: activity.hourly_activity_from(i.instants, **o),
        percent=("view_per", "cart_per", "purchase_per"),
        counts=("total_views", "total_cart", "total_purchase", "total_interactions"),
        preview=24,
    ),
    ReportSpec("repeat_purchases", lambda i, **o: sales.repeat_purchases(i.events, **o), preview=30),
    ReportSpec(
        "monthly_product_sales",
        lambda i, **o: sales.monthly_product_sales_from(i.totals, **o),
        currency=("month_total", "total_sales_product"),
        percent=("month_share",),
    ),
    ReportSpec(
        "daily_sales_variability",
        lambda i, **o: sales.daily_sales_variability_from(i.totals, **o),
        currency=("min_sales", "max_sales", "range_sales", "avg_sales", "stddev"),
        percent=("coefficient_var",),
    ),
    ReportSpec(
        "top_sales_days",
        lambda i, **o: sales.top_sales_days_from(i.totals, **o),
        currency=("deviation",),
        percent=("deviation_per",),
    ),
    ReportSpec("weekday_activity", lambda i, **o: activity.weekday_activity_from(i.instants, **o)),
    ReportSpec(
        "price_variation",
        lambda i, **o: sales.price_variation_from(i.totals, **o),
        currency=("total_sales", "avg_price", "range_price", "stddev_price"),
        percent=("coefficient_var",),
    ),
)

# The five reports of the earlier version of the report set.
EARLIER_REPORTS = (
    ReportSpec("product_conversion", lambda i, **o: sales.product_conversion(i.events, **o)),
    ReportSpec("busiest_days", lambda i, **o: activity.busiest_days(i.events, **o)),
    ReportSpec("category_purchases", lambda i, **o: sales.category_purchases_from(i.totals, **o)),
    ReportSpec("brand_share", lambda i, **o: activity.brand_share(i.events, **o)),
    ReportSpec("weekday_intensity", lambda i, **o: activity.weekday_intensity_from(i.instants, **o)),
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def write_counted(df: DataFrame, dest: str, name: str, preview: int = 20, show: bool = True) -> tuple[str, int]:
    """Preview one report, write it and return its path and the number of rows written.

    The report is small and kept in memory while it is previewed and written,
    so it is computed once; the rows are counted on the write itself.
    """
    owned = not df.is_cached  # a caller's own cache is left to the caller
    report = df.cache() if owned else df
    if show and preview > 0:
        report.show(preview, truncate=False)
    seen = Observation(f"rows_{name}")
    path = write_report(report.observe(seen, F.count(F.lit(1)).alias("rows")), dest, name, preview, show=False)
    rows = int(seen.get["rows"])
    if owned:
        report.unpersist()
    return path, rows


def write_reports(
    spark: SparkSession, inputs: ReportInputs, specs: Iterable[ReportSpec], dest: str, show: bool = True
) -> DataFrame:
    """Compute, format and write each report; one row per report with path and rows."""
    written = []
    for spec in specs:
        path, rows = write_counted(spec.display(inputs), dest, spec.name, spec.preview, show)
        written.append((spec.name, path, rows))
    return spark.createDataFrame(written, RUN_SCHEMA)


def _shared_inputs(ev: DataFrame, dest: str) -> tuple[ReportInputs, Observation]:
    """Store the shared aggregates under ``<dest>/shared``, counting the input rows on the way."""
    seen = Observation("input_rows")
    counted = ev.observe(seen, F.count(F.lit(1)).alias("rows"))
    inputs = ReportInputs(ev, instants=activity.instant_counts(counted)).stored(f"{dest.rstrip('/')}/shared")
    return inputs, seen


def run_insight_reports(spark: SparkSession, ev: DataFrame, dest: str, show: bool = True) -> DataFrame:
    """Count the prepared events, then write the eight marketing reports under ``dest``.

    The events are scanned three times in all: once for the purchase totals,
    once for the per-instant counts (which also counts the input rows), and
    once for the repeat purchases, which need users and sessions.
    """
    inputs, seen = _shared_inputs(ev, dest)
    rows = seen.get["rows"]
    log.info("running reports over %d prepared events", rows)
    if show:
        print(f"Reports over {rows:,} prepared events")
    return write_reports(spark, inputs, INSIGHT_REPORTS, dest, show)


def run_earlier_reports(spark: SparkSession, ev: DataFrame, dest: str, show: bool = True) -> DataFrame:
    """Write the five reports of the earlier report set under ``dest``."""
    inputs, _ = _shared_inputs(ev, dest)
    return write_reports(spark, inputs, EARLIER_REPORTS, dest, show)


def session_analysis_report(ev: DataFrame, dest: str, bins: int = 10, show: bool = True) -> DataFrame:
    """Write per-session durations and outcomes, then the duration histogram report.

    The per-session table is written once as Parquet and the histogram is
    computed from that written table, so the session aggregation runs once.
    """
    spark = ev.sparkSession
    per_session = f"{dest.rstrip('/')}/sessions"
    sessions.session_outcomes(ev).write.mode("overwrite").parquet(per_session)
    hist = sessions.duration_histogram(spark.read.parquet(per_session), bins)
    write_counted(hist, dest, "session_duration_histogram", 20, show)
    return hist


def data_profile_report(df: DataFrame, dest: str, show: bool = True) -> DataFrame:
    """Write the one-row overview and the per-column profile of a table as reports.

    The table is scanned three times: for its repeated rows, for the distinct values
    of its columns, and once for all other measures, which both reports share.
    """
    measures = profiling.column_measures(df).cache()  # one row
    write_counted(profiling.profile_overview(df, measures), dest, "profile_overview", 1, show)
    # One row per column: kept in memory so the caller's use of the result
    # does not profile the table a second time.
    report = profiling.data_profile(df, measures=measures).cache()
    write_counted(report, dest, "data_profile", 20, show)
    measures.unpersist()
    return report


# --- DuckDB check query --------------------------------------------------------


def _money_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE '$ ' || format('{{:,.2f}}', round_even(CAST({c} AS DOUBLE), 2)) END"


FORMATTED_TOP_CATEGORIES_SQL = f"""
WITH t AS ({sales.TOP_CATEGORIES_SQL})
SELECT CAST(category_id AS VARCHAR) AS category_id, category_code,
       format('{{:,}}', count_purchase_category) AS count_purchase_category,
       {_money_sql("sales_category")} AS sales_category,
       CAST(best_selling_product_id AS VARCHAR) AS best_selling_product_id,
       format('{{:,}}', count_purchase_product) AS count_purchase_product,
       {_money_sql("sales_product")} AS sales_product,
       CASE WHEN category_sales_per IS NULL THEN NULL
            ELSE format('{{:,.2f}}', round_even(category_sales_per * 100, 2)) || ' %' END AS category_sales_per
FROM t
"""
