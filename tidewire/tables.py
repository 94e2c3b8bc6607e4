"""Named tables under one root folder, read with their declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of parts).  A
table that has not been built yet reads as zero rows of its schema, so the
first processing cycle and the dashboards work on an empty store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tidewire.schemas import TABLES
from tidewire.session import fresh_dir

# Stored tables are mostly text, of which this codec writes about half as much as Spark's default.
CODEC = "zstd"


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_parquet_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet.

    With a ``schema`` no file is opened to find the columns; those of the folders' names are added to it.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as err:
        if _missing(err):
            return None
        raise


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every stored row of ``name`` with exactly its declared columns and types."""
    schema = TABLES[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stored(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """``df`` written to the shared folder and read back, with a folder for each value of the columns ``folders``.

    Cuts the lineage and keeps the rows on storage that outlives executors, so
    a lost one costs its running tasks and nothing already computed.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, partitionBy=list(folders) or None, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_or_empty(spark: SparkSession, root: str, name: str = "gold_ai_news") -> DataFrame:
    """``read_table`` under the name the jobs use for optional inputs."""
    return read_table(spark, root, name)
