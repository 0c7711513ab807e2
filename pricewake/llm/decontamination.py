"""Benchmark passages inside training documents, found by winnowing.

Of every ``WINDOW - GRAM + 1`` consecutive word 5-grams the one with the smallest
hash is kept as a fingerprint. Any shared run of ``WINDOW`` words therefore
shares a fingerprint, at the same place in the run. Documents are joined with
the benchmark on fingerprints, and each hit is extended to the windows around it,
which are compared in full.

The benchmark side is sent to all tasks in blocks of bounded size; a benchmark
of several blocks costs one scan of the documents for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import DOCUMENT_COLUMNS, map_arrow, read_table
from pricewake.llm.words import ALPHANUMERIC, LOWER, find_words, hash_runs, hash_words, text_slices

WINDOW, GRAM = 10, 5
#: UTF-8 bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 8_000_000


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest value in each run of ``width`` values (the last of equals)."""
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
    at = np.arange(len(runs)) + width - 1 - runs.argmin(axis=1)
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


class Benchmark:
    """One block of benchmark items: their fingerprints, windows and owners."""

    def __init__(self, items: list[tuple[object, str]]):
        """``items`` are (item_id, text); an item without words is never found."""
        self.item_ids = [str(item) for item, _ in items]
        windows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        prints = []
        for first, data, borders in text_slices(pa.array([text for _, text in items], pa.large_string())):
            data = LOWER[data]
            starts, ends, begin = find_words(data, borders, ALPHANUMERIC)
            words = hash_words(data, starts, ends)
            for k, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
                if b > a:
                    width = min(WINDOW, b - a)
                    own = hash_runs(words[a:b], width)
                    windows.setdefault(width, []).append(own)
                    owners.setdefault(width, []).append(np.full(len(own), first + k))
                if b - a >= WINDOW:
                    grams = hash_runs(words[a:b], GRAM)
                    prints.append(grams[winnow(grams, WINDOW - GRAM + 1)])
        self.fingerprints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, dtype=np.uint64)
        #: For each window length: sorted window hashes and the items they come from.
        self.windows = {}
        for width in windows:
            hashes, items_of = np.concatenate(windows[width]), np.concatenate(owners[width])
            order = np.argsort(hashes, kind="stable")
            self.windows[width] = hashes[order], items_of[order]

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions of words inside a benchmark window, items found) in one document."""
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        found = []
        for width, (hashes, items_of) in self.windows.items():
            runs = hash_runs(words, width)
            if width == WINDOW and len(runs):
                grams = hash_runs(words, GRAM)
                at = winnow(grams, WINDOW - GRAM + 1)
                at = at[_contains(self.fingerprints, grams[at])]
                near = np.unique((at[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
                near = near[(near >= 0) & (near < len(runs))]
            else:
                near = np.arange(len(runs))
            low = np.searchsorted(hashes, runs[near], "left")
            high = np.searchsorted(hashes, runs[near], "right")
            same = high > low
            for a, b in set(zip(low[same].tolist(), high[same].tolist())):
                found.append(items_of[a:b])
            np.add.at(hit, near[same], 1)
            np.add.at(hit, near[same] + width, -1)
        return np.flatnonzero(np.cumsum(hit[:-1])), np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _ranges(positions: np.ndarray) -> list[dict[str, int]]:
    """Word positions as maximal ranges."""
    if not len(positions):
        return []
    cuts = np.flatnonzero(np.diff(positions) > 1)
    starts = np.concatenate((positions[:1], positions[cuts + 1]))
    ends = np.concatenate((positions[cuts], positions[-1:])) + 1
    return [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, one at a time on the driver."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    for block in range(count):
        yield [tuple(row) for row in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()]


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _search(own: Benchmark, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each run of texts: index of the first, word counts, and matches."""
    for first, data, borders in text_slices(texts):
        data = LOWER[data]
        starts, ends, begin = find_words(data, borders, ALPHANUMERIC)
        words = hash_words(data, starts, ends)
        yield first, np.diff(begin), [own.matches(words[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of ASCII letters (lower-cased), digits and
    non-ASCII characters. A word is hit if it lies in any occurrence of ten
    consecutive words of an item (all its words if it has fewer). Returns per
    input row doc_id, n_words, hit_ranges (of word positions) and item_ids (as
    strings, sorted). Null texts have no words and an empty benchmark hits
    nothing. Repeated rows stay, each with the same result.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for items in _blocks(benchmark):
        shared = context.broadcast(Benchmark(items))

        def search(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            for first, counts, results in _search(shared.value, batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, len(results)),
                    "text_id": batch.column("text_id").slice(first, len(results)),
                    "n_words": pa.array(counts, pa.int64()),
                    "hit_ranges": pa.array([_ranges(hit) for hit, _ in results], _RANGES),
                    "item_ids": pa.array([sorted({shared.value.item_ids[i] for i in ids}) for _, ids in results], pa.list_(pa.string())),
                })

        rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
        part = map_arrow(rows, search, "doc_id long, text_id long, n_words long, hit_ranges array<struct<start:long,end:long>>, item_ids array<string>")
        if found is None:
            found = part
        else:
            more = part.filter("size(item_ids) > 0").dropDuplicates(["doc_id", "text_id"])
            same = found["doc_id"].eqNullSafe(more["doc_id"]) & (found["text_id"] == more["text_id"])
            found = found.join(more, same, "left").select(
                found["doc_id"], found["text_id"], found["n_words"],
                F.coalesce(F.concat(found["hit_ranges"], more["hit_ranges"]), found["hit_ranges"]).alias("hit_ranges"),
                F.coalesce(F.array_sort(F.array_union(found["item_ids"], more["item_ids"])), found["item_ids"]).alias("item_ids"))
    return found.drop("text_id")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts and a digest of :func:`contamination`: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    # Ranges from different benchmark blocks may overlap: each word counts once.
    covered = F.aggregate(
        F.array_sort("hit_ranges"), F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reached")),
        lambda so_far, range_: F.struct(
            (so_far["total"] + F.greatest(F.lit(0), range_["end"] - F.greatest(range_["start"], so_far["reached"]))).alias("total"),
            F.greatest(so_far["reached"], range_["end"]).alias("reached")),
        lambda done: done["total"])
    n_items = F.size("item_ids").cast("long")
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", covered.alias("n_hit"), n_items.alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_items > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, in their own columns and without a shuffle."""
    kept = docs.select(*DOCUMENT_COLUMNS)
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items))

        def clean(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            for first, _, results in _search(shared.value, batch.column("text")):
                yield batch.slice(first, len(results)).filter(pa.array([not len(ids) for _, ids in results], pa.bool_()))

        kept = map_arrow(kept, clean, kept.schema)
    return kept


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
