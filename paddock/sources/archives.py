"""Zipped Shapefile archives of polygon boundaries.

Archives are read with Spark's ``binaryFile`` source and decoded on the executors with
``mapInPandas``: one archive is one unit of work, so ingest scales with the number of
archives (a zip file cannot be split). Decode once and keep the rows as Parquet.

Only what boundary files need is decoded: polygon records (shape type 5, and null
shapes) from the ``.shp`` member and text or numeric attributes from the ``.dbf`` member
(dBase III), in the encoding named by a ``.cpg`` member (UTF-8 by default). The layout
follows the published ESRI Shapefile Technical Description (1998).
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_POLYGON = 5
_NULL_SHAPE = 0


def _member(names: list[str], suffix: str) -> str | None:
    found = sorted(n for n in names if n.lower().endswith(suffix))
    return found[0] if found else None


def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _contains(ring: np.ndarray, x: float, y: float) -> bool:
    xs, ys = ring[:, 0], ring[:, 1]
    x1, y1, x2, y2 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    crosses = (y1 > y) != (y2 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        at = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(crosses & (x < at)) % 2)


def _polygon_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons: clockwise rings are shells, the others holes.

    A hole goes to the first shell containing its first vertex, else to the shell
    before it.
    """
    parts: list[list[np.ndarray]] = []
    holes: list[tuple[int, np.ndarray]] = []
    for ring in rings:
        if _signed_area(ring) <= 0:
            parts.append([ring])
        else:
            holes.append((len(parts) - 1, ring))
    if not parts:
        return [[r] for r in rings]
    for before, hole in holes:
        x, y = hole[0]
        owner = next((i for i, p in enumerate(parts) if _contains(p[0], x, y)), max(before, 0))
        parts[owner].append(hole)
    return parts


def read_shp(data: bytes) -> list[list[list[np.ndarray]] | None]:
    """Polygon geometries of a ``.shp`` file, one per record (None for null shapes)."""
    if len(data) < 100 or struct.unpack(">i", data[:4])[0] != 9994:
        raise ValueError("not a Shapefile main file")
    out: list[list[list[np.ndarray]] | None] = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape = struct.unpack("<i", content[:4])[0]
        if shape == _NULL_SHAPE:
            out.append(None)
            continue
        if shape != _POLYGON:
            raise ValueError(f"shape type {shape} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts])) + [n_points]
        pts = np.frombuffer(content, dtype="<f8", count=2 * n_points, offset=44 + 4 * n_parts).reshape(-1, 2)
        rings = [pts[starts[i]:starts[i + 1]] for i in range(n_parts)]
        out.append(_polygon_parts(rings))
    return out


def read_dbf(data: bytes, encoding: str = "utf-8") -> pd.DataFrame:
    """Attributes of a dBase III table as text columns (NULL for blank values).

    Rows flagged as deleted are left out; the index tells the place of the others.
    """
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii")
        fields.append((name, chr(raw[11]), raw[16]))
        pos += 32
    rows, places = [], []
    for i in range(n_records):
        rec = data[header_len + i * record_len:header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            continue
        offset, row = 1, []
        for _, kind, width in fields:
            raw = rec[offset:offset + width]
            offset += width
            text = raw.decode(encoding, errors="replace")
            text = text.strip() if kind in "NFD" else text.rstrip(" ")
            row.append(text if text != "" else None)
        rows.append(row)
        places.append(i)
    return pd.DataFrame(rows, index=places, columns=[f[0] for f in fields], dtype=object)


def _as_rows(geometry: list[list[np.ndarray]] | None):
    if geometry is None:
        return None
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in geometry]


def decode_archive(path: str, content: bytes, attributes: Sequence[str]) -> pd.DataFrame:
    """One row per boundary record of one zipped archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = zf.namelist()
        shp, dbf, cpg = _member(names, ".shp"), _member(names, ".dbf"), _member(names, ".cpg")
        if shp is None or dbf is None:
            raise ValueError(f"{path}: archive lacks a .shp or .dbf member")
        encoding = zf.read(cpg).decode("ascii").strip() if cpg else "utf-8"
        shapes = read_shp(zf.read(shp))
        attribute_rows = zf.read(dbf)
    n_records, table = struct.unpack("<I", attribute_rows[4:8])[0], read_dbf(attribute_rows, encoding)
    if n_records != len(shapes):
        raise ValueError(f"{path}: {len(shapes)} shapes but {n_records} attribute rows")
    out = pd.DataFrame({"source": path, "record_no": table.index.to_numpy("int32") + 1}, index=table.index)
    for a in attributes:
        out[a.lower()] = table[a] if a in table.columns else None
    out["geometry"] = [_as_rows(shapes[i]) for i in table.index]
    return out


ATTRIBUTES = ("GEOID", "STATEFP", "COUNTYFP", "NAME")


def read_boundary_archives(spark: SparkSession, path: str, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Boundary rows from every ``*.zip`` archive under ``path``, as ``decode_archives`` gives them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    return decode_archives(files.withColumnRenamed("path", "file_name"), attributes)


def decode_archives(archives: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Boundary rows of zipped archives held as rows of ``file_name`` and ``content``.

    Columns: ``source`` (file name), ``record_no`` (1-based), the attributes in
    lower case as text, and ``geometry`` as parts, rings and vertices. Records whose
    attributes are flagged as deleted have no row; records without a shape have no geometry.
    """
    fields = [T.StructField("source", T.StringType()), T.StructField("record_no", T.IntegerType())]
    fields += [T.StructField(a.lower(), T.StringType()) for a in attributes]
    fields.append(T.StructField("geometry", _geometry_type()))
    schema = T.StructType(fields)
    attrs = list(attributes)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path_, content in zip(batch["file_name"], batch["content"]):
                yield decode_archive(path_, bytes(content), attrs)

    # Ship this module's decoder by value, so executors need not have the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return archives.select("file_name", "content").mapInPandas(decode, schema)


def _geometry_type() -> T.DataType:
    vertex = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    return T.ArrayType(T.ArrayType(T.ArrayType(vertex)))
