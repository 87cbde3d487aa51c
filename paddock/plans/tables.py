"""Merging into stored Parquet tables partitioned by one column.

A merge rewrites only the partitions its new rows touch (dynamic partition overwrite).
The merged rows are checkpointed to the cluster's checkpoint folder before they
replace the partitions they were read from, so the write never reads the files it is
overwriting and a lost executor recomputes nothing from deleted files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from paddock.sources.tables import checkpoint_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (a missing or empty folder is not)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def touched_rows(spark: SparkSession, path: str, schema: StructType, column: str, rows: DataFrame) -> DataFrame:
    """Rows of the stored table in the partitions that ``rows`` touch.

    The partition values stay a table of their own, however many there are; while it is
    small, Spark reads no other partition.
    """
    touched = rows.select(column).distinct()
    return spark.read.schema(schema).parquet(path).join(touched, column, "left_semi").select(*schema.names)


def overwrite_partitions(merged: DataFrame, path: str, column: str) -> None:
    """Replace the partitions present in ``merged``, leaving the others untouched."""
    checkpoint_root(merged.sparkSession)
    stable = merged.checkpoint(eager=True)
    (
        stable.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def flat_schema(spec: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return StructType(fields)
