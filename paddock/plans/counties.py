"""County inventory jobs: saved API responses joined to county boundaries.

The main job picks the 2022 census county cattle inventory out of the saved responses,
parses the counts, builds county ids and joins them to the boundaries of contiguous
states. It is finished by a per-state inventory-weighted centroid and the distance from
it to the border crossing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import build_geoid as geoid_of
from paddock.operators import geometry, inventory, quality
from paddock.operators.joins import join_small
from paddock.plans import tables as stored
from paddock.sources import responses
from paddock.sources.archives import ATTRIBUTES, decode_archives
from paddock.sources.sinks import read_csv_text, write_csv
from paddock.sources.tables import new_work_dir, read_table


def county_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "county_boundaries")


def inventory_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "inventory_responses")


def records(spark: SparkSession, tables: str) -> DataFrame:
    return responses.response_records(inventory_responses(spark, tables))


def clean_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.clean_inventory(records(spark, tables))


def contiguous_counties(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.exclude_codes(county_boundaries(spark, tables))


def joined_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.boundary_attribute_join(contiguous_counties(spark, tables), clean_inventory(spark, tables))


# Responses and records ----------------------------------------------------------------

def json_envelope_scan(spark: SparkSession, tables: str, reports: str | None = None) -> DataFrame:
    """One row per inventory record; fails when no response holds any record.

    The responses without data are listed in ``<reports>/empty_responses``, in a new folder under the
    checkpoint root by default, before the check, so the list is there when the job fails.
    """
    reports = reports or new_work_dir(spark, "inventory_reports")
    _write_report(empty_responses(spark, tables), f"{reports}/empty_responses")
    return responses.require_records(records(spark, tables))


def empty_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Responses holding no records, with the reason."""
    return responses.empty_responses(inventory_responses(spark, tables))


def survey_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the 2022 census county cattle inventory."""
    return inventory.survey_slice(records(spark, tables)).select(
        "response_id", "record_no", "state_name", "state_ansi", "county_ansi", "value_text"
    )


def parse_grouped_number(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's count parsed to a number, NULL when not numeric."""
    return inventory.with_value(records(spark, tables)).select("response_id", "record_no", "value_text", "value")


def drop_non_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose count parses as a number."""
    parsed = inventory.with_value(records(spark, tables))
    return inventory.drop_non_numeric(parsed).select("response_id", "record_no", "value_text", "value")


def build_geoid(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's five-character county id."""
    return inventory.with_geoid(records(spark, tables)).select(
        "response_id", "record_no", "state_ansi", "county_ansi", "geoid"
    )


def inventory_withheld_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per state and marker, inventory records dropped because the count is withheld."""
    return inventory.withheld_counts(records(spark, tables))


def inventory_clean(spark: SparkSession, tables: str) -> DataFrame:
    """The inventory statistic as numeric rows with a county id."""
    return clean_inventory(spark, tables)


def archived_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """County polygons and attributes of every stored boundary archive."""
    return decode_archives(read_table(spark, tables, "boundary_archives"), (*ATTRIBUTES, "ALAND"))


# Boundaries and the join --------------------------------------------------------------

def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """County id, state code and geometry of every county."""
    return county_boundaries(spark, tables).select("geoid", "statefp", "geometry")


def exclude_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Counties of contiguous states (and of any unlisted code)."""
    return contiguous_counties(spark, tables)


def boundary_attribute_join(spark: SparkSession, tables: str) -> DataFrame:
    """All counties joined to clean inventory rows."""
    return inventory.boundary_attribute_join(county_boundaries(spark, tables), clean_inventory(spark, tables))


def county_inventory(spark: SparkSession, tables: str, reports: str | None = None) -> DataFrame:
    """Contiguous-state counties joined to the inventory; fails without any record.

    The job's reports (NULLs per column, row and column counts, responses without data)
    are written to ``reports`` or a new folder under the checkpoint root; the joined table
    is returned lazily. The clean inventory is written once, so that the reports and
    the result do not parse the responses again.
    """
    responses.require_records(records(spark, tables))
    reports = reports or new_work_dir(spark, "county_inventory_reports")
    clean, path = clean_inventory(spark, tables), new_work_dir(spark, "clean_inventory")
    clean.write.parquet(path)
    clean = spark.read.schema(clean.schema).parquet(path)
    joined = inventory.boundary_attribute_join(contiguous_counties(spark, tables), clean)
    items = {
        "null_profile": quality.null_profile(joined).coalesce(1),
        "table_shape": inventory.table_shape(joined).coalesce(1),
        "empty_responses": empty_responses(spark, tables),
    }
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for job in [pool.submit(_write_report, df, f"{reports}/{name}") for name, df in items.items()]:
            job.result()
    return joined


def _write_report(report: DataFrame, path: str) -> None:
    report.write.mode("overwrite").parquet(path)


def county_inventory_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULL count per column of the joined table."""
    return quality.null_profile(joined_inventory(spark, tables))


def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Row and column counts of the joined table."""
    return inventory.table_shape(joined_inventory(spark, tables))


def inventory_unmatched_geoids(spark: SparkSession, tables: str) -> DataFrame:
    """Inventory county ids that match no boundary, with their record counts."""
    return inventory.unmatched_geoids(clean_inventory(spark, tables), county_boundaries(spark, tables))


def state_inventory_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per state: inventory total, joined rows and counties."""
    return inventory.state_totals(joined_inventory(spark, tables))


# Centroids and distance ---------------------------------------------------------------

def county_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Each county's planar centroid and area in degrees."""
    return geometry.centroids(county_boundaries(spark, tables), ["geoid", "statefp"])


def haversine_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Each county centroid's distance to the border crossing, in kilometres."""
    points = geometry.centroids(county_boundaries(spark, tables), ["geoid"])
    return geometry.with_distance_to(points, "centroid_y", "centroid_x").select("geoid", "distance_km")


def _located_join(spark: SparkSession, tables: str) -> DataFrame:
    """Joined inventory rows with their county's centroid instead of its geometry.

    Centroids are taken once per county, before the join, so repeated records of one
    county do not repeat the polygon work and no geometry travels with the join.
    """
    points = geometry.centroids(contiguous_counties(spark, tables), ["geoid", "statefp"])
    inv = clean_inventory(spark, tables).select("geoid", "value")
    return join_small(inv, points, "geoid", "inner")


def weighted_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Per state, the inventory-weighted centroid of its county centroids."""
    return geometry.weighted_centroids(_located_join(spark, tables))


def state_weighted_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Per state, the weighted centroid and its distance to the border crossing."""
    w = geometry.weighted_centroids(_located_join(spark, tables))
    return geometry.with_distance_to(w, "centroid_lat", "centroid_lon")


# CSV output ---------------------------------------------------------------------------

def csv_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the county attributes as a CSV folder and return it read back as text."""
    output = output or new_work_dir(spark, "county_csv")
    columns = ["geoid", "statefp", "countyfp", "name"]
    write_csv(county_boundaries(spark, tables), output, columns)
    return read_csv_text(spark, output, columns)


# Latest revision of each statistic ----------------------------------------------------

REVISION_KEYS = ("geoid", "source_desc", "agg_level_desc", "year", "short_desc", "domain_desc")
REVISION_COLUMNS = REVISION_KEYS + ("value_text", "value", "load_time", "response_id")
REVISION_ORDER = ("load_time", "requested_at", "response_id", "record_no")
REVISION_SCHEMA = stored.flat_schema(
    "geoid string, source_desc string, agg_level_desc string, year string, short_desc string, "
    "domain_desc string, value_text string, value double, load_time string, response_id bigint, "
    "requested_at timestamp_ntz, record_no int, state_part string"
)


def revision_records(saved: DataFrame) -> DataFrame:
    """Every record of the saved responses with a county id, ready to merge."""
    recs = responses.response_records(saved, keep=("response_id", "requested_at"))
    return (
        inventory.with_value(recs)
        .withColumn("geoid", geoid_of("state_ansi", "county_ansi"))
        .where(F.col("geoid").isNotNull())
        .withColumns(
            {
                "state_part": F.substring("geoid", 1, 2),
                "requested_at": F.col("requested_at").cast("timestamp_ntz"),
            }
        )
        .select(*[f.name for f in REVISION_SCHEMA.fields])
    )


def merge_latest_inventory(spark: SparkSession, path: str, new_records: DataFrame) -> None:
    """Merge records into the stored table, keeping the latest revision of each key.

    Latest means the greatest ``load_time`` (text in ``yyyy-MM-dd HH:mm:ss.SSS``), then
    the later request, the greater response id and the later array position; exact
    repeats collapse. The table is partitioned by the state part of the county id and
    only touched states are rewritten.
    """
    if not stored.table_exists(spark, path):
        latest = inventory.latest_revision(new_records, REVISION_KEYS, REVISION_ORDER)
        latest.select(*[f.name for f in REVISION_SCHEMA.fields]).write.mode("overwrite").partitionBy(
            "state_part"
        ).parquet(path)
        return
    if new_records.isEmpty():
        return
    old = stored.touched_rows(spark, path, REVISION_SCHEMA, "state_part", new_records)
    both = old.select(*new_records.columns).unionByName(new_records)
    latest = inventory.latest_revision(both, REVISION_KEYS, REVISION_ORDER)
    stored.overwrite_partitions(latest.select(*[f.name for f in REVISION_SCHEMA.fields]), path, "state_part")


def read_latest_inventory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(path).select(*REVISION_COLUMNS)
