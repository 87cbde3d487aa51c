"""County inventory: the survey statistic, numeric counts, county ids and the join to
county boundaries.

The boundary table holds one row per county (a few thousand rows however large the
inventory grows), so it is broadcast after a size check and the join runs map-side:
repeated requests for one state never pile onto one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import build_geoid, not_in_codes, parse_grouped_number, strip_outer_space, zero_pad
from paddock.operators.joins import join_small

JOINED_COLUMNS = ("geoid", "statefp", "geometry", "state_name", "state_ansi", "county_ansi", "value")


def survey_slice(records: DataFrame, slice_: Mapping[str, str] = defaults.INVENTORY_SLICE) -> DataFrame:
    """Records of one statistic: every field equal to its value, case and spaces counting."""
    cond = F.lit(True)
    for name, value in slice_.items():
        cond = cond & (F.col(name) == F.lit(value))
    return records.where(cond)


def with_value(records: DataFrame, text: str = "value_text") -> DataFrame:
    """Add ``value``, the count parsed from text with thousands separators."""
    return records.withColumn("value", parse_grouped_number(text))


def drop_non_numeric(records: DataFrame, column: str = "value") -> DataFrame:
    """Records whose parsed count is present; withheld or malformed counts are dropped."""
    return records.where(F.col(column).isNotNull())


def with_geoid(records: DataFrame, state: str = "state_ansi", county: str = "county_ansi") -> DataFrame:
    """Add the five-character county id ``geoid``."""
    return records.withColumn("geoid", build_geoid(state, county))


def clean_inventory(
    records: DataFrame, slice_: Mapping[str, str] = defaults.INVENTORY_SLICE
) -> DataFrame:
    """The statistic's records as numeric rows with a county id."""
    return (
        survey_slice(records, slice_)
        .transform(with_value)
        .transform(drop_non_numeric)
        .transform(with_geoid)
        .select("response_id", "state_name", "state_ansi", "county_ansi", "value", "geoid")
    )


def exclude_codes(
    counties: DataFrame, codes: Sequence[str] = defaults.NON_CONTIGUOUS_STATE_CODES, column: str = "statefp"
) -> DataFrame:
    """Counties whose state code is not in the deny list; NULL codes stay."""
    return counties.where(not_in_codes(column, codes))


def boundary_attribute_join(counties: DataFrame, inventory: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner join of county boundaries to inventory rows on ``geoid``.

    One row per match: a county with several records repeats, unmatched rows on either
    side vanish and a NULL id never matches. The geometry is carried through. The
    boundary side is broadcast when a size probe allows it, or as ``broadcast`` says
    when the caller has already probed it (a stream probes once, not per batch).
    """
    left = counties.select("geoid", "statefp", "geometry")
    right = inventory.select("geoid", "state_name", "state_ansi", "county_ansi", "value")
    if broadcast is None:
        return join_small(right, left, "geoid", "inner").select(*JOINED_COLUMNS)
    side = F.broadcast(left) if broadcast else left
    return right.join(side, "geoid", "inner").select(*JOINED_COLUMNS)


def unmatched_geoids(inventory: DataFrame, counties: DataFrame) -> DataFrame:
    """Inventory county ids that match no boundary, with the rows carrying each."""
    ids = counties.select("geoid")
    return (
        join_small(inventory.where(F.col("geoid").isNotNull()), ids, "geoid", "left_anti")
        .groupBy("geoid")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def state_totals(joined: DataFrame) -> DataFrame:
    """Per state: total count, joined rows and distinct counties."""
    return joined.groupBy("statefp").agg(
        F.sum("value").alias("total_value"),
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_distinct("geoid").alias("counties"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def latest_revision(records: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the record that is greatest by ``order`` (compared left to right).

    A ``groupBy`` with ``max`` over a struct whose leading fields are the order: partial
    maxima are taken map-side, so a key revised many times costs one small buffer.
    """
    others = [c for c in records.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *others)).alias("_best")
    return records.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def withheld_counts(records: DataFrame, slice_: Mapping[str, str] = defaults.INVENTORY_SLICE) -> DataFrame:
    """Per state code and marker, the statistic's records dropped for a non-numeric count.

    ``marker`` is the trimmed count text (such as ``(D)`` withheld or ``(Z)`` less than
    half a unit), ``empty`` for blank text and ``missing`` for no text. The state code is
    zero-padded to two characters, as in county ids.
    """
    sliced = with_value(survey_slice(records, slice_)).where(F.col("value").isNull())
    text = strip_outer_space(F.col("value_text"))
    marker = F.when(F.col("value_text").isNull(), F.lit("missing")).when(text == "", F.lit("empty")).otherwise(text)
    return sliced.groupBy(zero_pad(F.col("state_ansi"), 2).alias("statefp"), marker.alias("marker")).agg(
        F.count(F.lit(1)).alias("records")
    )
