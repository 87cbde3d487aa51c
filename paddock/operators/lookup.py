"""Commodity labelling against a lookup table, and its audits.

Matching is on the whole string, sensitive to case, spacing and Unicode: dirty variants
stay unmapped so they show up in the audit rather than being silently merged. A NULL
label in the lookup marks a key that is deliberately excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import defaults
from paddock.functions.columns import loose_text
from paddock.operators.joins import fits_broadcast, join_small

_MATCHED = "_in_lookup"


def require_unique_keys(lookup: DataFrame, key: str = "commodity") -> None:
    """Fail when a lookup key is NULL or occurs twice, in a lookup of any size.

    A duplicate key would multiply the rows joined to it.
    """
    counts = lookup.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    if not counts.where(F.col("k").isNull() | (F.col("n") > 1)).isEmpty():
        raise ValueError(f"lookup keys in column {key!r} must be unique and non-NULL")


def checked_lookup(
    lookup: DataFrame,
    key: str = "commodity",
    max_rows: int = defaults.BROADCAST_MAX_ROWS,
    max_bytes: int = defaults.BROADCAST_MAX_BYTES,
) -> DataFrame:
    """The whole lookup after checking its keys, broadcast when small.

    Callers filter what this returns, never what they pass in, so that a key that is both
    labelled and excluded is found.
    """
    require_unique_keys(lookup, key)
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows, max_bytes) else lookup


def lookup_label(
    df: DataFrame,
    lookup: DataFrame,
    key: str = "commodity",
    label: str = "label",
    matched: bool = False,
) -> DataFrame:
    """Add ``label`` for an exact key match, NULL when excluded or not found.

    With ``matched=True`` a boolean column ``_in_lookup`` tells excluded keys (matched,
    NULL label) from unmapped ones (not matched).
    """
    side = lookup.select(F.col(key).alias(key), F.col(label).alias(label))
    if matched:
        side = side.withColumn(_MATCHED, F.lit(True))
    out = df.join(checked_lookup(side, key), key, "left")
    ordered = df.columns + [label] + ([_MATCHED] if matched else [])
    out = out.select(*ordered)
    if matched:
        out = out.withColumn(_MATCHED, F.coalesce(F.col(_MATCHED), F.lit(False)))
    return out


def drop_unlabelled(df: DataFrame, lookup: DataFrame, key: str = "commodity", label: str = "label") -> DataFrame:
    """Rows whose key has a non-NULL label; excluded, unmapped and NULL keys are dropped.

    An inner join: a NULL key never matches.
    """
    side = checked_lookup(lookup.select(key, label), key).where(F.col(label).isNotNull())
    return df.join(side, key, "inner").select(*df.columns, label)


def unmapped_keys(df: DataFrame, lookup: DataFrame, key: str = "commodity") -> DataFrame:
    """Distinct keys absent from the lookup; a NULL key is listed as one NULL row.

    The anti join runs map-side against the broadcast lookup, so only unmapped rows
    reach the distinct aggregation.
    """
    side = checked_lookup(lookup.select(key), key)
    return df.select(key).join(side, key, "left_anti").distinct()


def excluded_keys(df: DataFrame, lookup: DataFrame, key: str = "commodity", label: str = "label") -> DataFrame:
    """Distinct keys that occur and that the lookup deliberately excludes (NULL label)."""
    side = checked_lookup(lookup.select(key, label), key).where(F.col(label).isNull())
    return df.select(key).join(side, key, "left_semi").distinct()


def near_matches(df: DataFrame, lookup: DataFrame, key: str = "commodity", label: str = "label") -> DataFrame:
    """Keys absent from the lookup that equal a lookup key after loose folding.

    Rows are counted per distinct key before the match (a map-side-combined
    aggregation), so only distinct strings meet the broadcast lookup. One row per
    unmapped string and matching lookup key: the string, its row count, the key and
    the key's label (NULL for an excluded key).
    """
    side = checked_lookup(lookup.select(key), key)
    unmapped = (
        df.where(F.col(key).isNotNull())
        .join(side, key, "left_anti")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_loose", loose_text(key))
    )
    keys = lookup.select(
        F.col(key).alias("lookup_key"), F.col(label).alias(label), loose_text(key).alias("_loose")
    )
    return join_small(unmapped, keys, "_loose", "inner").select(key, "row_count", "lookup_key", label)
