"""The Shapefile archive reader on a small archive built byte by byte in the test."""

import io
import os
import struct
import tempfile
import zipfile

from paddock.sources.archives import read_boundary_archives


def polygon_record(rings):
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(rings)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
    return body


def shp(records):
    out = b""
    for i, body in enumerate(records, start=1):
        out += struct.pack(">2i", i, len(body) // 2) + body
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(out)) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8)
    return header + out


def dbf(rows, widths):
    names = ["GEOID", "NAME"]
    head = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), 32 + 32 * len(names) + 1, 1 + sum(widths))
    desc = b"".join(struct.pack("<11sc4xBB14x", n.encode(), b"C", w, 0) for n, w in zip(names, widths))
    recs = b"".join(b" " + b"".join(v.encode("utf-8").ljust(w, b" ") for v, w in zip(r, widths)) for r in rows)
    return head + desc + b"\r" + recs + b"\x1a"


def test_reader_groups_holes_and_keeps_attributes(spark):
    square_cw = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]       # shell: clockwise
    hole_ccw = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]             # hole: counter-clockwise
    other_cw = [(20, 0), (20, 1), (21, 1), (21, 0), (20, 0)]
    records = [polygon_record([square_cw, other_cw, hole_ccw]), struct.pack("<i", 0)]
    # Invented county attributes, one name with non-ASCII letters.
    rows = [("01001", "Sainte-Thérèse"), ("01003", "Empty")]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("c.shp", shp(records))
        zf.writestr("c.dbf", dbf(rows, [5, 20]))
        zf.writestr("c.cpg", "UTF-8")
    folder = tempfile.mkdtemp(prefix="paddock-shp-")
    with open(os.path.join(folder, "c.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    got = {r.geoid: r for r in read_boundary_archives(spark, folder, ("GEOID", "NAME")).collect()}
    assert got["01001"].name == "Sainte-Thérèse" and got["01003"].geometry is None
    parts = [[[(v.x, v.y) for v in ring] for ring in part] for part in got["01001"].geometry]
    assert parts == [[[(float(x), float(y)) for x, y in square_cw], [(float(x), float(y)) for x, y in hole_ccw]],
                     [[(float(x), float(y)) for x, y in other_cw]]]
