"""Laws the trade chain must keep on real tables: counts reconcile, totals survive."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import cleaning, lookup, quality, series
from paddock.plans import trade
from tests.helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = data_dir(request.param)
    return trade.trade_rows(spark, folder), trade.commodity_lookup(spark, folder)


def test_filters_reconcile(tables):
    rows, lk = tables
    total = rows.count()
    kept = cleaning.date_range_filter(rows).count()
    rejected = cleaning.date_range_rejects(rows).count()
    null_period = rows.where(F.col("period").isNull()).count()
    assert kept + rejected + null_period == total
    assert cleaning.fill_defaults(rows).count() == total
    assert cleaning.fill_defaults(rows).where(F.col("quantity").isNull()).count() == 0
    marked = lookup.lookup_label(rows, lk)
    assert marked.count() == total  # unique keys never multiply rows
    m = quality.mapping_summary(lookup.lookup_label(cleaning.clean_trade_rows(rows), lk, matched=True)).first()
    assert m.rows_before == m.retained + m.excluded + m.unmapped


def test_aggregation_preserves_totals(tables):
    rows, lk = tables
    labelled = lookup.drop_unlabelled(cleaning.clean_trade_rows(rows), lk)
    before = labelled.agg(F.sum("value"), F.sum("quantity"), F.count(F.lit(1))).first()
    after = series.monthly_series(labelled).agg(
        F.sum("total_value"), F.sum("total_quantity"), F.sum("num_transactions")).first()
    assert tuple(before) == tuple(after)
    by_series = series.series_totals(labelled).agg(F.sum("total_value")).first()[0]
    assert by_series == before[0]
