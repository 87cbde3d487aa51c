"""Queries without reference SQL, checked on the sample tables against plain Python."""

import csv
import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from paddock.plans import counties, extracts, trade
from tests.helpers import data_dir, spark_rows

FIVE = {"Period": "period", "Commodity": "commodity", "State": "state", "Value ($)": "value", "Quantity": "quantity"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


# Geometry -----------------------------------------------------------------------------

def parse_feature(text):
    f = json.loads(text)
    props, geom = f.get("properties") or {}, f.get("geometry")
    def s(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))
    parts = None
    if geom is not None:
        coords = geom["coordinates"]
        parts = [coords] if geom["type"] == "Polygon" else coords
    return s(props.get("PRUID")), s(props.get("CARUID")), s(props.get("CARENAME")), (geom or {}).get("type"), parts


def centroid(parts):
    a2 = mx = my = 0.0
    x0, y0 = parts[0][0][0]
    for part in parts:
        for j, ring in enumerate(part):
            p = np.asarray(ring, dtype=float) - (x0, y0)
            q = np.roll(p, -1, axis=0)
            c = p[:, 0] * q[:, 1] - q[:, 0] * p[:, 1]
            s = c.sum()
            w = 1.0 if j == 0 else -1.0
            a2 += w * abs(s)
            mx += w * np.sign(s) * ((p[:, 0] + q[:, 0]) * c).sum()
            my += w * np.sign(s) * ((p[:, 1] + q[:, 1]) * c).sum()
    if a2 == 0:
        return a2 / 2, None, None
    return a2 / 2, mx / (3 * a2) + x0, my / (3 * a2) + y0


def test_county_centroids_and_distance(spark, folder):
    rows = {r["geoid"]: r for r in table(folder, "county_boundaries")}
    got = {r.geoid: r for r in counties.county_centroids(spark, folder).collect()}
    dist = {r.geoid: r.distance_km for r in counties.haversine_distance(spark, folder).collect()}
    for geoid, r in rows.items():
        parts = [[[(v["x"], v["y"]) for v in ring] for ring in p] for p in r["geometry"]]
        a, x, y = centroid(parts)
        assert got[geoid].area == pytest.approx(a, rel=1e-9)
        assert abs(got[geoid].centroid_x - x) < 1e-9 and abs(got[geoid].centroid_y - y) < 1e-9
        p1, p2 = math.radians(y), math.radians(49.001291)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(-111.960102 - x) / 2) ** 2
        assert dist[geoid] == pytest.approx(2 * 6371.0088 * math.asin(math.sqrt(min(h, 1.0))), abs=1e-6)


def test_weighted_centroids_match_python(spark, folder):
    joined = counties.county_inventory(spark, folder).select("geoid", "statefp", "value").collect()
    cents = {r.geoid: (r.centroid_x, r.centroid_y) for r in counties.county_centroids(spark, folder).collect()}
    acc = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for r in joined:
        x, y = cents[r.geoid]
        a = acc[r.statefp]
        a[0] += r.value
        if x is not None:
            a[1] += r.value
            a[2] += r.value * x
            a[3] += r.value * y
    got = {r.statefp: r for r in counties.state_weighted_centroids(spark, folder).collect()}
    assert got.keys() == acc.keys()
    for s, (tw, w, wx, wy) in acc.items():
        assert got[s].total_weight == pytest.approx(tw)
        if tw == 0:
            assert got[s].centroid_lon is None
        else:
            assert got[s].centroid_lon == pytest.approx(wx / w, abs=1e-9)
            assert got[s].centroid_lat == pytest.approx(wy / w, abs=1e-9)


# Extract files ------------------------------------------------------------------------

def lines_by_file(folder):
    out = defaultdict(dict)
    for r in table(folder, "trade_extract_lines"):
        out[r["file_id"]][r["line_no"]] = r["line"]
    return out


def fields(line):
    return next(csv.reader([line])) if line else [""]


def parse_period(t):
    if t and re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None
    if t and re.fullmatch(r"\d{4}-\d{2}", t):
        try:
            return dt.date.fromisoformat(t + "-01")
        except ValueError:
            return None
    return None


def parse_int(t):
    if t and re.fullmatch(r"-?\d+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def brute_load(folder):
    tags = {r["file_id"]: (r["animal_type"], r["flow_type"]) for r in table(folder, "extract_files")}
    out = {}
    for f, ls in lines_by_file(folder).items():
        if f not in tags or 2 not in ls:
            continue
        names = fields(ls[2])
        for n, text in ls.items():
            if n <= 2 or text == "":
                continue
            vals = fields(text)
            rec = {}
            for h, c in FIVE.items():
                i = names.index(h) if h in names else None
                v = vals[i] if i is not None and i < len(vals) else None
                rec[c] = v if v != "" else None
            out[(f, n)] = (parse_period(rec["period"]), rec["commodity"], rec["state"],
                           parse_int(rec["value"]), parse_int(rec["quantity"])) + tags[f]
    return out


def test_preamble_and_tags(spark, folder):
    by_file = lines_by_file(folder)
    want = Counter((f, n, ls[2], t) for f, ls in by_file.items() if 2 in ls for n, t in ls.items() if n > 2 and t != "")
    assert spark_rows(extracts.csv_preamble_scan(spark, folder)) == want
    tags = {r["file_id"]: (r["animal_type"], r["flow_type"]) for r in table(folder, "extract_files")}
    got = extracts.tag_source(spark, folder).collect()
    assert len(got) == sum(len(ls) for ls in by_file.values())
    assert all((r.animal_type, r.flow_type) == tags.get(r.file_id, (None, None)) for r in got)


def test_header_check_on_sample(spark, folder):
    by_file = lines_by_file(folder)
    for r in extracts.extract_header_check(spark, folder).collect():
        names = fields(by_file[r.file_id][2]) if 2 in by_file.get(r.file_id, {}) else []
        assert r.missing_columns == sum(h not in names for h in FIVE)
        assert r.extra_columns == sum(n not in FIVE for n in names)
        assert r.valid == (r.missing_columns == 0 and len(set(names)) == len(names))


def test_manifest_load_and_series_from_extracts(spark, folder):
    want = brute_load(folder)
    got = {(r.file_id, r.line_no): tuple(r[2:]) for r in extracts.manifest_load(spark, folder).collect()}
    assert got == want
    labels = {r["commodity"]: r["label"] for r in table(folder, "commodity_lookup")}
    series = defaultdict(lambda: [0, 0, 0])
    for (period, commodity, state, value, quantity, animal, flow) in want.values():
        q = quantity or 0
        if (period is None or not dt.date(2019, 10, 1) <= period <= dt.date(2024, 9, 30) or state is None
                or value is None or value < 0 or q < 0 or labels.get(commodity) is None):
            continue
        a = series[(period, state, animal, flow, labels[commodity])]
        a[0] += value
        a[1] += q
        a[2] += 1
    rows = extracts.series_from_extracts_table(spark, folder).collect()
    assert {(r.period, r.state, r.animal_type, r.flow_type, r.label): [r.total_value, r.total_quantity, r.num_transactions]
            for r in rows} == dict(series)


def test_ingest_rerun_replaces_output(spark, folder, tmp_path):
    out = str(tmp_path / "typed")
    first = spark_rows(extracts.trade_extract_ingest(spark, folder, out))
    second = spark_rows(extracts.trade_extract_ingest(spark, folder, out))
    assert first == second == spark_rows(extracts.manifest_load(spark, folder))


def test_head_rows_come_from_the_table(spark, folder):
    rows = spark_rows(trade.head_rows(spark, folder))
    assert sum(rows.values()) == 5
    whole = spark_rows(spark.read.parquet(os.path.join(folder, "trade_records.parquet")))
    assert all(whole[k] >= n for k, n in rows.items())
