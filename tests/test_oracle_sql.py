"""Each job against its reference SQL in DuckDB, on the sample tables and the odd ones."""

import pytest

from paddock.plans import counties, counties_sql, trade, trade_sql
from tests.helpers import assert_same, data_dir, duck_rows

EXACT = [(trade, trade_sql, n) for n in dir(trade_sql) if n.isupper() and not n.startswith("_")
         and not n.endswith("_EXACT")]
EXACT += [(counties, counties_sql, n) for n in dir(counties_sql) if n.isupper() and not n.startswith("_")]
FUNCTION = {"TRADE_SERIES": "trade_series_table"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sqls,name", EXACT, ids=[e[2].lower() for e in EXACT])
def test_matches_reference_sql(spark, scale, module, sqls, name):
    if name == "INVENTORY_LATEST_REVISION":
        pytest.skip("merged through a stored table; checked with its staging")
    folder = data_dir(scale)
    fn = getattr(module, FUNCTION.get(name, name.lower()))
    assert_same(fn(spark, folder), getattr(sqls, name), folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_estimates_within_tolerance(spark, scale):
    folder = data_dir(scale)
    exact = next(iter(duck_rows(trade_sql.DISTINCT_SERIES_EXACT, folder)))[0]
    est = trade.approx_series_cardinality(spark, folder).first()[0]
    assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact
    want = {(a, f): n for (a, f, n) in duck_rows(trade_sql.DISTINCT_COMMODITIES_EXACT, folder)}
    got = {(r.animal_type, r.flow_type): r.approx_commodities for r in trade.approx_distinct_commodities(spark, folder).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_price_quantiles_are_observed_and_near_rank(spark):
    folder = data_dir("sf0.01")
    labelled = trade.labelled_rows(spark, folder).where("quantity > 0")
    prices = {}
    for r in labelled.selectExpr("label", "CAST(value AS DOUBLE) / quantity AS p").collect():
        prices.setdefault(r.label, []).append(r.p)
    for r in trade.approx_unit_price_quantiles(spark, folder).collect():
        ps = sorted(prices[r.label])
        n = len(ps)
        assert r.rows_priced == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in ps
            lo, hi = ps.index(v), n - 1 - ps[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_job_reports_equal_the_separate_queries(spark):
    from tests.helpers import spark_rows

    folder = data_dir("odd")
    outputs = trade.reports_from_cube(trade.audit_cube(trade.trade_rows(spark, folder), trade.commodity_lookup(spark, folder)))
    separate = {
        "date_range_summary": trade.date_range_summary, "null_profile": trade.null_profile,
        "unmapped_keys": trade.unmapped_keys, "excluded_keys": trade.excluded_keys,
        "counts_by_year": trade.counts_by_year, "counts_by_label": trade.counts_by_label,
        "coverage_summary": trade.coverage_summary, "series": trade.trade_series_table,
        "series_cardinality": trade.series_cardinality, "top_series": trade.top_series,
    }
    for name, fn in separate.items():
        assert spark_rows(outputs[name]) == spark_rows(fn(spark, folder)), name
