"""File sources and sinks: optional Parquet scans and partitioned writers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewake.session import run_dir, shuffles_freed


def optional_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path``; a missing or empty path gives an empty typed frame.

    Any other error (a corrupt file, a schema clash) is raised, so a broken
    input never passes for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        cond = (e.getCondition() or "") if hasattr(e, "getCondition") else ""
        if "PATH_NOT_FOUND" in cond or "UNABLE_TO_INFER_SCHEMA" in cond or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared area and read it back.

    Steps that need the rows several times then read compact files instead of
    parsing the source again, also after an executor was lost.
    """
    path = run_dir(df.sparkSession, purpose)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    The rebalance hint groups rows by partition value before writing (few
    files per partition) and lets adaptive execution split a hot partition.
    """
    replace_partitions(df.hint("rebalance", *partition_cols), path, partition_cols, fmt, **options)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", **options: str) -> None:
    """Write rows that are already grouped by ``partition_cols``.

    Dynamic partition overwrite keeps every partition the new data does not
    touch, so rewriting one batch or one (symbol, date) never drops others.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .options(**options)
        .save(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read JSON with an explicit schema.

    ``multiline=False`` reads JSON Lines (one record per line, files split
    across tasks); ``multiline=True`` reads whole-file documents such as a
    provider's array payload, one file per task. The layout is always the
    caller's explicit choice: reading JSON Lines as whole-file documents
    would keep only each file's first record.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)
