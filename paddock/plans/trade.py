"""Trade jobs over the loaded trade table and the commodity lookup.

The main job cleans trade rows to the analysis range, labels them from the lookup and
aggregates them to one row per trading series and period. The other functions are the
reports the job makes on the way, each a separate lazy query over the same inputs.
All of them run as one scan of ``trade_records`` with filters pushed into Parquet, a
map-side join against the broadcast lookup and, where they aggregate, one shuffle.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions import columns
from paddock.operators import cleaning, lookup, quality, series
from paddock.plans import tables as stored
from paddock.sources.tables import new_work_dir, read_table
from paddock.sources.tables import stored as stored_once

TRADE_COLUMNS = (
    "source_file", "period", "commodity", "state", "value", "quantity",
    "animal_type", "flow_type", "loaded_at",
)


def trade_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trade_records")


def commodity_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "commodity_lookup")


def cleaned_rows(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_trade_rows(trade_rows(spark, tables))


def labelled_rows(spark: SparkSession, tables: str) -> DataFrame:
    return lookup.drop_unlabelled(cleaned_rows(spark, tables), commodity_lookup(spark, tables))


# Row-level steps --------------------------------------------------------------------

def date_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows inside the analysis range."""
    return cleaning.date_range_filter(trade_rows(spark, tables))


def date_range_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows dated outside the analysis range."""
    return cleaning.date_range_rejects(trade_rows(spark, tables))


def require_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows with every required field present."""
    return cleaning.require_fields(trade_rows(spark, tables))


def fill_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows with a missing quantity read as zero."""
    return cleaning.fill_defaults(trade_rows(spark, tables))


def non_negative_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows with non-negative value and quantity, quantity defaulted first."""
    return cleaning.non_negative_filter(cleaning.fill_defaults(trade_rows(spark, tables)))


def lookup_label(spark: SparkSession, tables: str) -> DataFrame:
    """Every trade row with its commodity label, NULL when excluded or unknown."""
    return lookup.lookup_label(trade_rows(spark, tables), commodity_lookup(spark, tables))


def drop_unlabelled(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows whose commodity has a label, with that label."""
    return lookup.drop_unlabelled(trade_rows(spark, tables), commodity_lookup(spark, tables))


def time_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every trade row with year, month and year-month of its period."""
    return series.time_features(trade_rows(spark, tables))


def unit_price(spark: SparkSession, tables: str) -> DataFrame:
    """Every trade row with its unit price."""
    return trade_rows(spark, tables).withColumn("unit_price", columns.unit_price("value", "quantity"))


def head_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Any ``n`` loaded trade rows, for a quick look."""
    return trade_rows(spark, tables).limit(n)


# Labelling audits ---------------------------------------------------------------------

def unmapped_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Commodities of cleaned rows that the lookup does not know."""
    return lookup.unmapped_keys(cleaned_rows(spark, tables), commodity_lookup(spark, tables))


def excluded_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Commodities of cleaned rows that the lookup deliberately excludes."""
    return lookup.excluded_keys(cleaned_rows(spark, tables), commodity_lookup(spark, tables))


def mapping_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows before labelling, retained, dropped, excluded and unmapped."""
    marked = lookup.lookup_label(cleaned_rows(spark, tables), commodity_lookup(spark, tables), matched=True)
    return quality.mapping_summary(marked)


def counts_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled rows per label."""
    return quality.counts_by_label(labelled_rows(spark, tables))


def distinct_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels present in the series table."""
    return series.distinct_labels(labelled_rows(spark, tables))


def commodity_near_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Unmapped commodities of cleaned rows that equal a lookup key once case, spacing,
    dashes and invisible characters are folded, with the key they would map to."""
    return lookup.near_matches(cleaned_rows(spark, tables), commodity_lookup(spark, tables))


def state_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """State spellings that differ from the dominant spelling only in case, padding or
    invisible characters, with their row counts."""
    return quality.text_variants(trade_rows(spark, tables), "state", "canonical_state")


# Date and field audits ----------------------------------------------------------------

def date_audit(spark: SparkSession, tables: str) -> DataFrame:
    """All trade rows and those without a period."""
    return quality.date_audit(trade_rows(spark, tables))


def date_range_summary(spark: SparkSession, tables: str) -> DataFrame:
    """What the analysis range keeps and removes."""
    return quality.date_range_summary(trade_rows(spark, tables))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs of the required trade columns after the date-range filter."""
    rows = cleaning.date_range_filter(trade_rows(spark, tables))
    return quality.null_profile(rows, ["period", "state", "value", "quantity", "animal_type", "flow_type"])


def counts_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows per year, before labelling drops any."""
    return quality.counts_by_year(cleaned_rows(spark, tables))


def sorted_report(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows per year in ascending year order, every year shown."""
    return quality.sorted_report(quality.counts_by_year(cleaned_rows(spark, tables)), "year")


def trade_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts through the whole cleaning and labelling chain, in one pass."""
    marked = lookup.lookup_label(trade_rows(spark, tables), commodity_lookup(spark, tables), matched=True)
    return quality.trade_stage_counts(marked)


def duplicate_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Trade rows loaded more than once, with their number of copies."""
    return quality.duplicate_rows_report(trade_rows(spark, tables))


# Series -------------------------------------------------------------------------------

def monthly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sums and row counts per series and period."""
    return series.monthly_series(labelled_rows(spark, tables))


def trade_series_table(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned, labelled monthly series table (lazy, nothing written)."""
    return series.trade_series(labelled_rows(spark, tables))


def series_id(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct series keys with their id."""
    return series.series_ids(labelled_rows(spark, tables))


def series_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Series rows and the exact number of distinct series."""
    return series.series_cardinality(labelled_rows(spark, tables))


def series_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total value per series."""
    return series.series_totals(labelled_rows(spark, tables))


def series_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Series rows per series, against the range's months."""
    return series.series_coverage(labelled_rows(spark, tables))


def coverage_summary(spark: SparkSession, tables: str) -> DataFrame:
    """How many series cover all months of the range."""
    return series.coverage_summary(series.series_coverage(labelled_rows(spark, tables)))


def top_series(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the highest total value."""
    return series.top_series(series.series_totals(labelled_rows(spark, tables)), k)


def earliest_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first ``n`` series rows by period."""
    return series.earliest_rows(series.trade_series(labelled_rows(spark, tables)), n)


def series_missing_months(spark: SparkSession, tables: str) -> DataFrame:
    """Months of the range in which each series has no row."""
    return series.series_missing_months(labelled_rows(spark, tables))


def series_revision_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Series months changed by late revisions, with the revised share of value."""
    return series.revision_impact(labelled_rows(spark, tables))


def approx_series_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of the number of distinct series."""
    return quality.approx_distinct_series(labelled_rows(spark, tables))


def approx_unit_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of row unit price per label."""
    return quality.approx_unit_price_quantiles(labelled_rows(spark, tables))


def approx_distinct_commodities(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of distinct commodity strings per animal and flow."""
    return quality.approx_distinct_by_group(
        trade_rows(spark, tables), ["animal_type", "flow_type"], "commodity", "approx_commodities"
    )


# The full job -------------------------------------------------------------------------

def write_series_table(series_df: DataFrame, path: str) -> None:
    """Write a series table as Parquet partitioned by ``year_month``, replacing it."""
    series_df.write.mode("overwrite").partitionBy("year_month").parquet(path)


def read_series_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored series; a table written from no rows is empty."""
    return spark.read.schema(SERIES_SCHEMA).parquet(path).select(*series.TRADE_SERIES_COLUMNS)


def audit_cube(rows: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Trade rows summed by everything the job's reports look at.

    One scan of the trade table and one map-side-combined aggregation give a table whose
    size follows the number of distinct periods, states, tags and commodity strings, not
    the number of rows. Every report of the job and the series table are then small
    aggregations of it.
    """
    marked = lookup.lookup_label(rows, lookup_table, matched=True)
    v, q = F.col("value"), F.col("quantity")
    # Labelled rows are reported by label, so their commodity text is not kept.
    commodity = F.when(F.col("label").isNull(), F.col("commodity")).alias("commodity")
    return marked.groupBy(
        "period", "state", "animal_type", "flow_type", commodity, "label", "_in_lookup",
        v.isNull().alias("value_null"),
        (v < 0).alias("value_negative"),
        q.isNull().alias("quantity_null"),
        (q < 0).alias("quantity_negative"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("sum_value"),
        F.sum(F.coalesce(q, F.lit(0))).alias("sum_quantity"),
    )


def stored_cube(rows: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """The audit cube, written once to the cluster's shared folder.

    Each of the many small reports then reads the few columns it needs in a few tasks; a cached
    cube would give every report one task per shuffle partition.
    """
    return stored_once(audit_cube(rows, lookup_table), "audit-cube")


def cleaned_cells(cube: DataFrame) -> DataFrame:
    """Cells of the audit cube whose rows pass every cleaning step."""
    return cube.where(
        columns.in_date_range("period", defaults.ANALYSIS_START, defaults.ANALYSIS_END)
        & F.col("state").isNotNull() & ~F.col("value_null") & F.col("animal_type").isNotNull()
        & F.col("flow_type").isNotNull() & ~F.col("value_negative") & ~F.coalesce("quantity_negative", F.lit(False))
    )


def reports_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The job's reports and series table, each a small aggregation of the audit cube."""
    n = F.col("n")
    inside = columns.in_date_range("period", defaults.ANALYSIS_START, defaults.ANALYSIS_END)
    period = F.col("period")
    summary = (
        cube.agg(
            F.sum(n).alias("total_rows"),
            F.sum(F.when(inside, n).otherwise(0)).alias("kept"),
            F.sum(F.when(period.isNotNull() & ~inside, n).otherwise(0)).alias("out_of_range"),
            F.sum(F.when(period.isNull(), n).otherwise(0)).alias("null_period"),
            F.min(F.when(inside, period)).alias("earliest_kept"),
            F.max(F.when(inside, period)).alias("latest_kept"),
        )
        .select(
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total_rows", "kept", "out_of_range", "null_period")],
            "earliest_kept", "latest_kept",
        )
        .withColumn("removed", F.col("total_rows") - F.col("kept"))
        .select("total_rows", "kept", "out_of_range", "null_period", "removed", "earliest_kept", "latest_kept")
    )
    in_range = cube.where(inside)
    null_flags = {
        "period": F.lit(False), "state": F.col("state").isNull(), "value": F.col("value_null"),
        "quantity": F.col("quantity_null"), "animal_type": F.col("animal_type").isNull(),
        "flow_type": F.col("flow_type").isNull(),
    }
    wide = in_range.agg(*[F.sum(F.when(flag, n).otherwise(0)).alias(c) for c, flag in null_flags.items()])
    nulls = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("null_count"))
                            for c in null_flags])).alias("p")
    ).select("p.*")
    cleaned = cleaned_cells(cube)
    labelled = cleaned.where(F.col("label").isNotNull())
    table = (
        labelled.groupBy(*defaults.SERIES_KEYS)
        .agg(
            F.sum("sum_value").alias("total_value"),
            F.sum("sum_quantity").alias("total_quantity"),
            F.sum(n).alias("num_transactions"),
        )
        .withColumn("year_month", F.date_format("period", "yyyy-MM"))
        .transform(series.with_price_and_id)
    )
    coverage = table.groupBy("series_id").agg(F.count(F.lit(1)).alias("num_months"))
    return {
        "date_range_summary": summary,
        "null_profile": nulls,
        "unmapped_keys": cleaned.where(~F.col("_in_lookup")).select("commodity").distinct(),
        "excluded_keys": cleaned.where(F.col("_in_lookup") & F.col("label").isNull()).select("commodity").distinct(),
        "counts_by_year": cleaned.groupBy(F.year("period").alias("year")).agg(F.sum(n).alias("row_count")).orderBy("year"),
        "counts_by_label": labelled.groupBy("label").agg(F.sum(n).alias("row_count")),
        "coverage_summary": series.coverage_summary(coverage),
        "series_cardinality": table.agg(
            F.count(F.lit(1)).alias("series_rows"), F.count_distinct("series_id").alias("distinct_series")
        ),
        "top_series": series.top_series(table.groupBy("series_id").agg(F.sum("total_value").alias("total_value"))),
        "series": table,
    }


def trade_series(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the trade job: write its reports and the series table, return the table.

    The trade table is read once into the audit cube, which is stored for the reports
    (it is small: one row per distinct combination of the reported fields).
    Output goes to ``output`` or a new folder under the checkpoint root; reports are
    written under ``_reports`` beside the partitioned series table.
    """
    output = output or new_work_dir(spark, "trade_series")
    cube = stored_cube(trade_rows(spark, tables), commodity_lookup(spark, tables))
    write_job_outputs(reports_from_cube(cube), output)
    return read_series_table(spark, f"{output}/series")


def write_job_outputs(outputs: dict[str, DataFrame], output: str) -> None:
    """Write the series table under ``output`` and every report under its ``_reports``.

    The reports are small, independent jobs over the kept cube; submitting them together
    lets the scheduler run them side by side with the series write.
    """
    reports = {name: df for name, df in outputs.items() if name != "series"}

    def write_report(name: str) -> None:
        reports[name].coalesce(1).write.mode("overwrite").parquet(f"{output}/_reports/{name}")

    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(write_report, name) for name in reports]
        done.append(pool.submit(write_series_table, outputs["series"], f"{output}/series"))
        for job in done:
            job.result()


# Incremental updates ------------------------------------------------------------------


SERIES_SCHEMA = stored.flat_schema(
    "year_month string, period date, state string, animal_type string, flow_type string, "
    "label string, total_value bigint, total_quantity bigint, num_transactions bigint, "
    "avg_unit_price double, series_id string"
)


LOAD_SCHEMA = stored.flat_schema(
    "year_month string, period date, state string, animal_type string, flow_type string, "
    "label string, total_value bigint, total_quantity bigint, num_transactions bigint, load string"
)


def replace_series_rows(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Store series rows whose totals are final, replacing any stored row of the same key.

    Used by the streaming job, whose state holds running totals: replaying a batch
    writes the same rows again, so a retried batch never double-counts.
    """
    updates = updates.select(*series.TRADE_SERIES_COLUMNS)
    if not stored.table_exists(spark, path):
        write_series_table(updates, path)
        return
    if updates.isEmpty():
        return
    old = stored.touched_rows(spark, path, SERIES_SCHEMA, "year_month", updates)
    kept = old.join(updates.select(*defaults.SERIES_KEYS), list(defaults.SERIES_KEYS), "left_anti")
    stored.overwrite_partitions(kept.select(*series.TRADE_SERIES_COLUMNS).unionByName(updates), path, "year_month")


def upsert_series(
    spark: SparkSession, path: str, new_rows: DataFrame, lookup_table: DataFrame, load: str | None = None
) -> None:
    """Merge newly loaded trade rows into a stored series table.

    New rows are cleaned, labelled and summed. The sums of every load are kept under ``_loads`` in
    the table's folder, and each series month that a load touches is added up from all of them, so
    keys stay unique and only those months are rewritten. A ``load`` that has a name can be merged
    again, also after a failure halfway, without counting twice; its rows must be the same each
    time. Without a name, every call counts as a new load.
    """
    labelled = lookup.drop_unlabelled(cleaning.clean_trade_rows(new_rows), lookup_table)
    loads = f"{path}/_loads"
    if not stored.table_exists(spark, loads) and stored.table_exists(spark, path):
        # What the table held before its first merge counts as a load of its own.
        _write_load(read_series_table(spark, path), loads, "stored table")
    load = load or uuid.uuid4().hex
    _write_load(series.monthly_series(labelled), loads, load)
    sums = spark.read.schema(LOAD_SCHEMA).parquet(loads)
    touched = sums.where(F.col("load") == load).select("year_month").distinct()
    merged = sums.join(touched, "year_month", "left_semi").groupBy("year_month", *defaults.SERIES_KEYS)
    merged = merged.agg(*[F.sum(c).alias(c) for c in ("total_value", "total_quantity", "num_transactions")])
    stored.overwrite_partitions(series.with_price_and_id(merged), path, "year_month")


def _write_load(sums: DataFrame, loads: str, name: str) -> None:
    """Keep the series sums of one load, replacing those of an earlier attempt."""
    rows = sums.select(*series.SERIES_COLUMNS).withColumn("load", F.lit(name))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(loads)
