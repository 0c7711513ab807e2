"""Document fingerprints that add up over paragraphs.

A fingerprint is a wide vector of integers, the sum of one vector per paragraph
modulo a power of two. The order of paragraphs does not matter, and a paragraph
is inserted or deleted by adding or subtracting its vector.

The vector has two parts. Four 64-bit lanes are hashed from the paragraph's exact
bytes and serve equality. 256 lanes of 32 bits hold a signed count for each pair
of neighbouring words in the paragraph; as most texts share few pairs, the
product of two such profiles estimates how much two documents have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import read_table
from pricewake.llm.words import LOWER, SPACED, find_words, hash_ranges, mix, text_slices

EXACT_LANES, PROFILE_LANES = 4, 256
_SALTS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, EXACT_LANES, dtype=np.uint64)
_LINE = np.ones(256, dtype=bool)
_LINE[ord("\n")] = False


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes (rows of uint64) and profile lanes (rows of int32) of each text."""
    exact, profile = [], []
    for _, data, borders in text_slices(texts):
        count = len(borders) - 1
        # Paragraphs are lines; the last line of a text needs no line end.
        starts, ends, begin = find_words(data, borders, _LINE)
        owner = np.repeat(np.arange(count), np.diff(begin))
        lines = hash_ranges(data, starts, ends)[0]
        lanes = np.zeros((count, EXACT_LANES), dtype=np.uint64)
        np.add.at(lanes, owner, mix(lines[:, None] ^ _SALTS))
        exact.append(lanes)
        low = LOWER[data]
        starts_w, ends_w, _ = find_words(low, borders, SPACED)
        words = hash_ranges(low, starts_w, ends_w)[0]
        line_of = np.searchsorted(starts, starts_w, "right") - 1
        # A pair lies within one line; the first word of a line also counts alone.
        before = np.concatenate((np.zeros(1, dtype=np.uint64), words[:-1])) if len(words) else words
        opens = np.concatenate(([True], line_of[1:] != line_of[:-1])) if len(words) else np.zeros(0, dtype=bool)
        pairs = mix(np.where(opens, np.uint64(0), before) * np.uint64(0x9E3779B97F4A7C15) + words)
        lane = owner[line_of] * PROFILE_LANES + (pairs % np.uint64(PROFILE_LANES)).astype(np.int64) if len(words) else np.zeros(0, dtype=np.int64)
        sign = np.where(pairs >> np.uint64(63), 1.0, -1.0)
        profile.append(np.bincount(lane, sign, count * PROFILE_LANES).astype(np.int32).reshape(count, -1))
    if not exact:
        return np.zeros((0, EXACT_LANES), dtype=np.uint64), np.zeros((0, PROFILE_LANES), dtype=np.int32)
    return np.concatenate(exact), np.concatenate(profile)


def combine(fingerprint: str, other: str, subtract: bool = False) -> str:
    """The fingerprint of a document after inserting (or deleting) the paragraphs of another."""
    (exact, profile), (more, extra) = _parse(fingerprint), _parse(other)
    return _format(exact - more, profile - extra) if subtract else _format(exact + more, profile + extra)


def _format(exact: np.ndarray, profile: np.ndarray) -> str:
    return (exact.astype("<u8").tobytes() + profile.astype("<i4").tobytes()).hex()


def _parse(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[:8 * EXACT_LANES], dtype="<u8"), np.frombuffer(raw[8 * EXACT_LANES:], dtype="<i4")


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, the estimated share of common word pairs: 1 for equal fingerprints, about 0 for unrelated ones."""
    a, b = left[1].astype(np.float64), right[1].astype(np.float64)
    both = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    near = np.clip(2 * (a * b).sum(axis=1) / np.maximum(both, 1), 0, 1)
    return np.where((left[0] == right[0]).all(axis=1) & (left[1] == right[1]).all(axis=1), 1.0, near)


def _bucket_of(bounds: list[int]):
    """The range of ids, between ``bounds``, that an id belongs to."""
    edges = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def bucket(ids):
        return ids.__class__(np.searchsorted(edges, ids.to_numpy(), "right").astype(np.int32))

    return bucket


def with_next_text(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents in ranges of ascending doc_id, each range followed by its next document.

    The rows are sorted within partitions; ``closes`` marks those that only follow
    a range. The range after the last begins with the first document.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = sorted({int(b) for b in rows.approxQuantile("key", [k / partitions for k in range(1, partitions)], 0.1 / partitions)}) if partitions > 1 else []
    placed = rows.withColumn("range", _bucket_of(bounds)("key"))
    firsts = sorted(placed.groupBy("range").agg(F.min("key").alias("key")).collect())
    # The first document of each range also closes the range before it.
    previous = {row.key: firsts[k - 1].range for k, row in enumerate(firsts)}
    edge = docs.sparkSession.createDataFrame(list(previous.items()), "key long, range int")
    closing = rows.filter(F.col("key").isin(list(previous))).withColumn("order", F.xxhash64("text"))
    closing = closing.groupBy("key").agg(F.min(F.struct("order", "doc_id", "text")).alias("row")).join(F.broadcast(edge), "key")
    closing = closing.select(F.lit(True).alias("closes"), "range", "key", "row.order", "row.doc_id", "row.text")
    body = placed.select(F.lit(False).alias("closes"), "range", "key", F.xxhash64("text").alias("order"), "doc_id", "text")
    return body.unionByName(closing).repartition(partitions, "range").sortWithinPartitions("range", "closes", "key", "order")


def fingerprint_report(docs: DataFrame, partitions: int) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edit replaces the last floor(n/2) characters by as many first characters
    of the next document in ascending doc_id order (the first follows the last).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. A null text is empty, a null doc_id comes first,
    and rows that share a doc_id follow one another in a fixed order.
    """
    ordered = with_next_text(docs, partitions)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                held += zip(part.column("closes").to_pylist(), part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                yield from _compare_rows(held)
                held = held[-1:]

    return ordered.select("closes", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare_rows(rows: list[tuple[bool, int, str]]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its successor; the last row waits for its own."""
    own = [k for k, row in enumerate(rows[:-1]) if not row[0]]
    if not own:
        return
    texts = [text for _, _, text in rows]
    edited = []
    for k in own:
        half = len(texts[k]) // 2
        edited.append(texts[k][:len(texts[k]) - half] + texts[k + 1][:half])
    exact, profile = fingerprints(pa.array(texts, pa.large_string()))
    changed = fingerprints(pa.array(edited, pa.large_string()))
    this, after = np.array(own), np.array(own) + 1
    yield pa.RecordBatch.from_pydict({
        "doc_id": pa.array([rows[k][1] for k in own], pa.int64()),
        "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": [_format(exact[k], profile[k]) for k in own],
        "edited_fingerprint": [_format(*pair) for pair in zip(*changed)],
        "near_edited": likeness((exact[this], profile[this]), changed),
        "near_next": likeness((exact[this], profile[this]), (exact[after], profile[after])),
    })


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole documents table."""
    return fingerprint_report(read_table(spark, folder, "documents"), int(spark.conf.get("spark.sql.shuffle.partitions")))
