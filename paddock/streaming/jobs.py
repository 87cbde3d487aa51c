"""Streaming jobs: trade series, extract ingest and county inventory.

Sources are Parquet folders read with ``readStream``; files are taken in arrival order.
Outputs are Parquet tables written from ``foreachBatch``:

* the series job keeps running totals in Spark's state store (update mode) and
  replaces the touched series rows of its table, so replaying a batch rewrites the
  same totals;
* the ingest and inventory jobs append each batch as its own ``batch_id`` partition
  with dynamic overwrite, so a retried batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from paddock import defaults
from paddock.operators import cleaning, inventory, lookup, series
from paddock.operators.joins import fits_broadcast
from paddock.plans.tables import table_exists
from paddock.plans.trade import replace_series_rows
from paddock.sources import extracts, responses


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def _start(frame: DataFrame, handler, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        frame.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def series_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    lookup_table: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the monthly series table current as trade rows land in ``source``.

    Rows are cleaned and labelled as they arrive (the lookup is a static, broadcast
    side) and summed per series key and period in the state store. No watermark drops
    late rows: a revision loaded months after its period still counts in its period;
    the state holds one small row per series month.
    """
    rows = _source(spark, source, schema, max_files)
    labelled = lookup.drop_unlabelled(cleaning.clean_trade_rows(rows), lookup_table)
    totals = labelled.groupBy(*defaults.SERIES_KEYS).agg(
        F.sum("value").alias("total_value"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("num_transactions"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The state is updated once, however often the merge reads its rows.
        batch = batch.persist()
        try:
            updates = series.with_price_and_id(batch.withColumn("year_month", F.date_format("period", "yyyy-MM")))
            replace_series_rows(batch.sparkSession, table, updates)
        finally:
            batch.unpersist()

    return _start(totals, merge, checkpoint, mode="update")


def extract_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    manifest: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Turn extract lines into typed, tagged trade rows as files land in ``source``.

    The lines of an extract file may arrive over several micro-batches, in any order. Headers
    are kept in ``<table>_headers``; lines that come before their header wait in ``<table>_waiting``
    and are loaded with the batch that brings it. Both are stored by batch, so a repeated
    batch gives the same rows.
    """
    lines = _source(spark, source, schema, max_files)

    def earlier(path: str, batch_id: int) -> DataFrame:
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)
        return rows.where(F.col("batch_id") < batch_id).select(*lines.columns)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = batch.where(F.col("line_no") == extracts.HEADER_LINE)
            old = earlier(f"{table}_headers", batch_id)
            known = new.unionByName(old)
            rest = batch.where(F.col("line_no") > extracts.HEADER_LINE)
            released = earlier(f"{table}_waiting", batch_id).join(new.select("file_id"), "file_id", "left_semi")
            ready = rest.join(known.select("file_id"), "file_id", "left_semi").unionByName(released)
            heads = known.join(ready.select("file_id").unionByName(new.select("file_id")), "file_id", "left_semi")
            files = manifest.join(heads.select("file_id"), "file_id", "left_semi")
            _append_batch(extracts.load_extracts(files, heads.unionByName(ready)), batch_id, table)
            _append_batch(rest.join(known.select("file_id"), "file_id", "left_anti"), batch_id, f"{table}_waiting")
            _append_batch(new, batch_id, f"{table}_headers")
        finally:
            batch.unpersist()

    return _start(lines, load, checkpoint)


def county_inventory_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    counties: DataFrame,
    table: str,
    empty_table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Join inventory records to contiguous-state counties as responses land.

    Responses without records are skipped and listed in ``empty_table``.
    """
    saved = _source(spark, source, schema, max_files)
    contiguous = inventory.exclude_codes(counties).select("geoid", "statefp", "geometry")
    small = fits_broadcast(contiguous)

    def join(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clean = inventory.clean_inventory(responses.response_records(batch))
            _append_batch(inventory.boundary_attribute_join(contiguous, clean, small), batch_id, table)
            _append_batch(responses.empty_responses(batch), batch_id, empty_table)
        finally:
            batch.unpersist()

    return _start(saved, join, checkpoint)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its ``batch_id`` partition column."""
    return spark.read.parquet(path).drop("batch_id")
