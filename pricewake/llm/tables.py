"""Reading the corpus tables and materialising intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewake.session import run_dir, shuffles_freed

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Bits of one bitmap of Spark's, and of all bitmaps that are sent to the tasks.
_BITMAP_BITS, _MOST_BITS = 1 << 15, 1 << 27


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``folder/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a frame under the cluster's shared folder and read it back.

    Cuts the lineage: later steps reread the files instead of recomputing, and
    a lost executor costs only its running tasks. The shuffles that led to the
    frame are freed at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    with shuffles_freed(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch] | None], schema: StructType | str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it yields result batches."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(each, schema)


def mostly_among(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``wanted``; no row moves.

    All tasks get a bitmap of the hashed keys, of 4 to 8 bytes per row of ``wanted`` and
    16 MB at most. Every wanted row stays, and at least 97% of the others go as long as
    ``wanted`` has up to 4 million rows. Put before a join, it keeps long rows
    that find no partner out of the shuffle.
    """
    size = min(_MOST_BITS, max(_BITMAP_BITS, 1 << (32 * wanted.count()).bit_length()))
    bit = F.pmod(F.xxhash64(key), F.lit(size))
    number, place = F.floor(bit / _BITMAP_BITS), bit % _BITMAP_BITS
    bitmaps = wanted.select(number.alias("_number"), place.alias("_place")).groupBy("_number").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bitmaps), number == F.col("_number")).filter(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.select(*df.columns)


def drawn_share(column: str, share: float) -> Column:
    """Whether a row belongs to a random ``share`` (0 to 1) of all rows, decided by a 64-bit hash of the column."""
    limit = round(share * 2**64) - 2**63
    return F.lit(True) if limit >= 2**63 else F.xxhash64(column) < F.lit(limit)


def id_bucket(column: str, buckets: int):
    """The bucket of an id: crc32 of its decimal text modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(buckets)
