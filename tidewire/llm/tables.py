"""Reading the corpus tables and writing the tables between steps."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.tables import stored


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def numbered(df: DataFrame) -> DataFrame:
    """``row_id, row``: every row of ``df`` as a struct with a number of its own, the same whenever it is read.

    Ids in the data can be missing or repeated, so rows are joined by these numbers.  A row
    of a Parquet table is numbered by its file and its place there, without a copy of
    the table; any other DataFrame is written first.  Store a table whose rows were
    multiplied, as by exploding, before numbering it: their places would repeat.
    """
    try:
        placed = df.select(F.struct(*df.columns).alias("row"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return numbered(stored(df, "numbered"))
    # Only the names of files are numbered in one task.
    file = F.row_number().over(Window.orderBy("path"))
    files = stored(placed.select("path").distinct().withColumn("file", file), "files")
    return placed.join(F.broadcast(files), "path").select((F.shiftleft(F.col("file").cast("long"), 40) + F.col("place")).alias("row_id"), "row")


#: Ids that one broadcast may hold, about 16 MB.
BROADCAST_IDS = 1 << 20


def by_ids(rows: DataFrame, ids: DataFrame, how: str, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is among the stored, unique ``ids`` (``left_semi``) or isn't (``left_anti``).

    Few ids are sent to the rows, which then stay where they are; many are joined
    by a shuffle of both.
    """
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, key, how)


#: Keys that one broadcast may hold, about 16 MB.
BROADCAST_KEYS = 1 << 19


def looked_up(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` joined with the stored ``keys`` by a column of 64-bit numbers, without moving the rows.

    The keys are broadcast in parts of bounded size; more keys take more passes over the rows.
    """
    passes = 1 + keys.count() // BROADCAST_KEYS
    part = F.pmod(column, F.lit(passes))
    return reduce(DataFrame.unionByName, [rows.join(F.broadcast(keys.where(part == i)), column) for i in range(passes)])


def id_remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key's decimal text modulo ``parts``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string")) % parts
