"""Size-checked joins give the same rows whether they broadcast or shuffle."""

from pyspark.sql import functions as F

from paddock.operators.joins import fits_broadcast, join_small
from tests.helpers import spark_rows


def test_fallback_join_matches_broadcast(spark):
    big = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    # A hot key: a third of the rows share k = 0.
    big = big.union(spark.range(0, 2500).select(F.lit(0).cast("bigint").alias("k"), F.col("id").alias("v")))
    small = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k bigint, name string")
    assert fits_broadcast(small, max_rows=10)
    assert not fits_broadcast(small, max_rows=3)
    assert not fits_broadcast(small, max_rows=10, max_bytes=10)
    for how in ("inner", "left", "left_anti", "left_semi"):
        wide = join_small(big, small, "k", how, max_rows=10)
        narrow = join_small(big, small, "k", how, max_rows=1)
        assert spark_rows(wide) == spark_rows(narrow), how


def test_lookup_check_at_every_size(spark):
    import pytest

    from paddock.operators import lookup

    good = spark.createDataFrame([(f"k{i}", "l") for i in range(50)], "commodity string, label string")
    bad = good.union(spark.createDataFrame([("k3", "m")], "commodity string, label string"))
    nulls = good.union(spark.createDataFrame([(None, "m")], "commodity string, label string"))
    for most in (1_000_000, 10):  # broadcast, or joined with a shuffle
        lookup.checked_lookup(good, max_rows=most)
        for wrong in (bad, nulls):
            with pytest.raises(ValueError):
                lookup.checked_lookup(wrong, max_rows=most)


def test_key_both_labelled_and_excluded_is_rejected(spark):
    import pytest

    from paddock.operators import lookup

    both = spark.createDataFrame([("k", "l"), ("k", None)], "commodity string, label string")
    rows = spark.createDataFrame([("k",)], "commodity string")
    for use in (lookup.drop_unlabelled, lookup.excluded_keys, lookup.lookup_label):
        with pytest.raises(ValueError):
            use(rows, both)

def test_size_probe_aggregate_path(spark, monkeypatch):
    from paddock.operators import joins

    monkeypatch.setattr(joins, "SMALL_SIDE_ROWS", 2)
    side = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k bigint, name string")
    assert joins.fits_broadcast(side, max_rows=10)
    assert not joins.fits_broadcast(side, max_rows=4)
    assert not joins.fits_broadcast(side, max_rows=10, max_bytes=10)
