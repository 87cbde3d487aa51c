"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.tables import new_work_dir

# Paths of the tables that the innermost ``temporary_tables`` has to delete.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it ran, and
    nothing before this point runs twice. A ``lasting`` table outlives ``temporary_tables``.
    """
    path = new_work_dir(df.sparkSession, name)
    made = _temporary.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` makes within this block at its end, but for lasting ones.

    What leaves the block must not read from them.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
