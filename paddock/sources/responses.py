"""Saved API responses: JSON bodies of the form ``{"data": [records]}``.

Bodies are parsed on the executors where they are stored; each record becomes a row by
a row-local ``posexplode``, so a response with many records never moves as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Record fields kept from each response, all as text; ``Value`` becomes ``value_text``.
RECORD_FIELDS = (
    "source_desc", "agg_level_desc", "year", "commodity_desc", "short_desc", "domain_desc",
    "state_name", "state_ansi", "county_ansi", "Value", "load_time",
)


def _envelope_schema(fields: Sequence[str]) -> str:
    inner = ", ".join(f"`{f}`: string" for f in fields)
    return f"struct<data: array<struct<{inner}>>>"


def response_records(
    responses: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    keep: Sequence[str] = ("response_id",),
    body: str = "body",
) -> DataFrame:
    """One row per element of each body's ``data`` array, in order.

    ``record_no`` is the 1-based position. Fields are read as text; a JSON number
    may lose trailing zeros, a missing key or JSON null gives NULL. Bodies without a data
    array, with an empty one, or that are not JSON give no rows. ``Value`` is renamed
    ``value_text``.
    """
    parsed = responses.select(*keep, F.from_json(F.col(body), _envelope_schema(fields)).alias("_env"))
    exploded = parsed.select(*keep, F.posexplode("_env.data").alias("_pos", "_rec"))
    names = {"Value": "value_text"}
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        *[F.col("_rec").getField(f).alias(names.get(f, f)) for f in fields],
    )


def require_records(records: DataFrame) -> DataFrame:
    """Fail when no response gave a record, as an empty inventory cannot be joined.

    The check stops at the first record found.
    """
    if records.isEmpty():
        raise ValueError("no saved response holds a non-empty data array")
    return records


def empty_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Responses that hold no records, with the reason.

    ``missing``: the body has no ``data`` key; ``empty``: ``data`` is not a non-empty
    array (JSON null, ``[]``, an object); ``invalid``: the body is not JSON.
    """
    v = F.try_parse_json(F.col(body))
    data = F.variant_get(v, "$.data", "variant")
    size = F.array_size(F.try_variant_get(v, "$.data", "array<variant>"))
    reason = (
        F.when(v.isNull(), F.lit("invalid"))
        .when(data.isNull(), F.lit("missing"))
        .when(F.coalesce(size, F.lit(0)) == 0, F.lit("empty"))
    )
    return (
        responses.select("response_id", "requested_at", "http_status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
