"""Property tests: the series job against a brute force, and geometric invariances."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from paddock.operators import cleaning, lookup, series

LOOKUP = [("A", "a"), ("B", "a"), ("C", "c"), ("X", None)]
START, END = dt.date(2019, 10, 1), dt.date(2024, 9, 30)

periods = st.one_of(st.none(), st.sampled_from([dt.date(2019, 9, 30), START, dt.date(2020, 2, 1),
                                                dt.date(2020, 2, 15), END, dt.date(2024, 10, 1)]))
row = st.tuples(
    periods,
    st.one_of(st.none(), st.sampled_from(["Montana", "montana", "Idaho", ""])),
    st.one_of(st.none(), st.sampled_from(["A", "B", "C", "X", "Z", "a"])),
    st.one_of(st.none(), st.integers(-5, 1000)),
    st.one_of(st.none(), st.integers(-2, 50)),
    st.sampled_from(["Bovine", "Equine"]),
    st.sampled_from(["Export", "Import"]),
)


def brute_force(rows):
    labels = dict(LOOKUP)
    out = defaultdict(lambda: [0, 0, 0])
    for p, s, c, v, q, a, f in rows:
        q = 0 if q is None else q
        if p is None or not (START <= p <= END) or s is None or v is None or v < 0 or q < 0:
            continue
        if c not in labels or labels[c] is None:
            continue
        acc = out[(p, s, a, f, labels[c])]
        acc[0] += v
        acc[1] += q
        acc[2] += 1
    return {k: (tv, tq, n, (tv / tq if tq > 0 else 0.0)) for k, (tv, tq, n) in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40), parts=st.integers(1, 5))
def test_series_matches_brute_force_under_any_partitioning(spark, rows, parts):
    schema = ("period date, state string, commodity string, value bigint, quantity bigint, "
              "animal_type string, flow_type string")
    df = spark.createDataFrame(rows, schema).repartition(parts)
    lk = spark.createDataFrame(LOOKUP, "commodity string, label string")
    got = {
        (r.period, r.state, r.animal_type, r.flow_type, r.label):
            (r.total_value, r.total_quantity, r.num_transactions, r.avg_unit_price)
        for r in series.trade_series(lookup.drop_unlabelled(cleaning.clean_trade_rows(df), lk)).collect()
    }
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert math.isclose(got[k][3], want[k][3], rel_tol=1e-12)


star = st.lists(st.floats(0.5, 10.0), min_size=3, max_size=12)


def star_polygon(radii, cx, cy):
    n = len(radii)
    pts = [(cx + r * math.cos(2 * math.pi * i / n), cy + r * math.sin(2 * math.pi * i / n)) for i, r in enumerate(radii)]
    return pts + [pts[0]]
