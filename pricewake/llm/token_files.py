"""Token ids in flat binary files, ready to be memory-mapped for training.

The format, per shard:

* ``<shard>.ids``: the ids of all its documents, one after another, as
  little-endian unsigned integers (2 bytes if the vocabulary fits, else 4).
* ``<shard>.offsets``: unsigned 64-bit integers, where each document starts in
  the shard, and the end of the last.
* ``<shard>.docs``: the doc_id of each document as signed 64-bit integers (the
  smallest one stands for null).

Shards follow one another in document order. An index frame lists them with the
number of tokens in all earlier shards, so a document's place in the whole
corpus is the shard's base plus its offset. Files get a fresh name per task
attempt and only those of successful attempts reach the index, so retried or
speculative tasks do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.encoder import default_tokenizer, encoder_of, share_tokenizer
from pricewake.llm.tables import materialize, read_table
from pricewake.session import run_dir

END_ID = 2
NO_ID = -(1 << 63)
_GROUP = 256


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _read(path: str, kind: str) -> np.ndarray:
    """A file as an array, memory-mapped where it lies on a mounted disk."""
    store, name = _filesystem(path)
    if isinstance(store, fs.LocalFileSystem):
        buffer = pa.memory_map(name).read_buffer()
    else:
        with store.open_input_file(name) as file:
            buffer = file.read_buffer()
    return np.frombuffer(buffer, dtype=kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every text and write it to ``folder``, in ascending ``order``.

    ``end_id`` follows each document. A null or empty text has this id alone.
    Rows without doc_id come first and keep a null id; repeated rows are written
    each time. Returns the index: shard, path, id_bytes, n_docs, n_tokens, base.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        end = encoder.pack([end_id])
        path = f"{folder}/{uuid.uuid4().hex}"
        store, name = _filesystem(path)
        total, n_docs = 0, 0
        with store.open_output_stream(f"{name}.ids") as ids, store.open_output_stream(f"{name}.offsets") as offsets, store.open_output_stream(f"{name}.docs") as owners:
            for batch in batches:
                owners.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                for at in range(0, batch.num_rows, _GROUP):
                    encoded = encoder.encode([text or "" for text in batch.column("text").slice(at, _GROUP).to_pylist()])
                    lengths = np.array([len(one) // encoder.id_bytes + 1 for one in encoded], dtype=np.uint64)
                    offsets.write((total + np.cumsum(lengths) - lengths).astype("<u8").tobytes())
                    ids.write(b"".join(part for one in encoded for part in (one, end)))
                    total += int(lengths.sum())
                    n_docs += len(encoded)
            offsets.write(np.array([total], dtype="<u8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path], "id_bytes": pa.array([encoder.id_bytes], pa.int32()),
                "n_docs": [n_docs], "n_tokens": [total],
            })

    store, name = _filesystem(folder)
    store.create_dir(name, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), "text", *[c for c in order if c not in ("doc_id", "text")])
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    shards = materialize(ordered.select("doc_id", "text").mapInArrow(write, "shard int, path string, id_bytes int, n_docs long, n_tokens long"), "token-files")
    # One row per shard, whatever the number of documents.
    found = sorted(shards.collect(), key=lambda row: row.shard)
    bases = accumulate((row.n_tokens for row in found), initial=0)
    return spark.createDataFrame([(*row, base) for row, base in zip(found, bases)], "shard int, path string, id_bytes int, n_docs long, n_tokens long, base long")


def read_token_files(index: DataFrame, shards: int) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _read(f"{row['path']}.ids", f"<u{row['id_bytes']}")
                offsets = _read(f"{row['path']}.offsets", "<u8").astype(np.int64)
                owners = _read(f"{row['path']}.docs", "<i8")
                for at in range(0, len(owners), 10_000):
                    own, borders = owners[at:at + 10_000], offsets[at:at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, pa.int64(), mask=own == NO_ID),
                        "start": pa.array(borders[:-1] + row["base"], pa.int64()),
                        "n_tokens": pa.array(np.diff(borders), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    })

    return index.repartition(max(1, shards)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer: str, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write the token files of ``docs`` under the shared folder and read them back."""
    index = write_token_files(docs, run_dir(docs.sparkSession, "token-files"), tokenizer, order=order)
    return read_token_files(index, index.count())


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole documents table, in ascending doc_id order."""
    return token_files(read_table(spark, folder, "documents"), default_tokenizer())
