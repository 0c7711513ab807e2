"""Near-duplicates by SimHash: an exact comparison of all fingerprints, in tiles.

Every text gets a 64-bit fingerprint; similar texts differ in few bits. All
distinct fingerprints are compared by exclusive-or and bit counts, tile by tile.
The number of set bits of a fingerprint changes by at most one per differing bit,
and so do the numbers of its four 16-bit parts. So tiles hold fingerprints of
similar part counts, and a pair of tiles whose counts differ by more than the radius
is skipped without a loss.

A task compares one pair of tiles and returns the links that connect its groups,
not all pairs within a group. A table of how many fingerprints have which part
counts (at most 17 to the power 4 rows) decides on the tiles. A cell of this table with too
many fingerprints, as a large group of near copies makes, is dealt to several tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.components import connected_components
from pricewake.llm.tables import map_arrow, materialize, read_table
from pricewake.llm.words import LOWER, SPACED, find_words, text_slices

SHINGLE_WORDS, SEED, RADIUS = 4, 42, 4
PARTS, PART_BITS = 4, 16
#: The corpus is cut into about this many tiles, of no fewer and no more fingerprints than these.
TILES, SMALLEST_TILE, LARGEST_TILE = 48, 2048, 1 << 22
#: Fingerprints of one tile that are compared with those of the other at a time.
STRIP, CHUNK = 256, 4096


def _shingle_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of all texts, and the number of shingles of each text."""
    starts, ends, first = find_words(data, borders, SPACED)
    inside = SPACED[data]
    kept = inside.copy()
    kept[ends[ends < len(data)]] = True
    place = np.concatenate(([0], np.cumsum(kept)))
    spaced = np.where(inside, data, 32).astype(np.uint8)[kept].tobytes()
    starts, ends, words = place[starts], place[ends], np.diff(first)
    count = np.where(words >= SHINGLE_WORDS, words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    opening = np.repeat(first[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    closing = opening + np.repeat(np.minimum(words, SHINGLE_WORDS), count) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(spaced[a:b], SEED) for a, b in zip(starts[opening].tolist(), ends[closing].tolist())]
    return np.array(hashes, dtype=np.uint64), count


def simhashes(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The fingerprint of each text: bits set in more than half of its shingles' hashes."""
    hashes, count = _shingle_hashes(data, borders)
    owner = np.repeat(np.arange(len(count)), count)
    ones = np.zeros((len(count), 64), dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, begin = np.unique(owner[at:at + (1 << 16)], return_index=True)
        ones[texts] += np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first, data, borders in text_slices(batch.column("text")):
        values = simhashes(LOWER[data], borders).view(np.int64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(first, len(values)), "fingerprint": pa.array(values)})


def part_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit part, one row per fingerprint."""
    return np.bitwise_count(np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, PARTS)).astype(np.int16)


def _halves(counts: np.ndarray, weights: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Rows of ``counts`` in groups of at most ``limit`` (by weight), by halving the widest part.

    Equal rows stay together, so a group of equal rows may exceed the limit.
    """
    waiting = [np.arange(len(counts))]
    while waiting:
        rows = waiting.pop()
        spread = np.ptp(counts[rows], axis=0)
        if weights[rows].sum() <= limit or not spread.any():
            yield rows
            continue
        values = counts[rows, int(np.argmax(spread))]
        share = np.cumsum(np.bincount(values, weights[rows]))
        cut = min(int(np.searchsorted(share, share[-1] / 2)), int(values.max()) - 1)
        waiting += [rows[values > max(cut, values.min())], rows[values <= max(cut, values.min())]]


def _gaps(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """The least difference of part counts between two boxes, summed over the parts."""
    return np.maximum(0, np.maximum(low - other_high, other_low - high)).sum(axis=-1)


def link_tiles(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``radius`` bits connect.

    Pairs lie between ``left`` and ``right``, or within ``left`` if ``right`` is
    None. Returns two arrays: fingerprints and what they are connected with.
    """
    nodes = left if right is None else np.concatenate([left, right])
    parent = np.arange(len(nodes))

    def roots(at: np.ndarray) -> np.ndarray:
        up = parent[at]
        while (parent[up] != up).any():
            up = parent[up]
        parent[at] = up
        return up

    counts = part_counts(nodes)
    outer, inner = np.arange(len(left)), np.arange(0 if right is None else len(left), len(nodes))
    for rows in _halves(counts[inner], np.ones(len(inner), np.int64), STRIP):
        for strip in np.split(inner[rows], range(STRIP, len(rows), STRIP)):
            low, high = counts[strip].min(axis=0), counts[strip].max(axis=0)
            close = outer[_gaps(counts[outer], counts[outer], low, high) <= radius]
            for chunk in np.split(close, range(CHUNK, len(close), CHUNK)):
                near = np.bitwise_count(nodes[strip, None] ^ nodes[chunk]) <= radius
                while near.any():
                    near &= roots(strip)[:, None] != roots(chunk)
                    linked = np.flatnonzero(near.any(axis=1))
                    for a, b in zip(strip[linked].tolist(), chunk[near[linked].argmax(axis=1)].tolist()):
                        while parent[a] != a:
                            a = parent[a]
                        while parent[b] != b:
                            b = parent[b]
                        parent[max(a, b)] = min(a, b)
    top = roots(np.arange(len(nodes)))
    moved = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[moved], nodes[top[moved]]


def _link_group(table: pa.Table) -> pa.Table:
    values = table.column("fingerprint").to_numpy().view(np.uint64)
    own, left, right = (table.column(name).to_numpy() for name in ("own", "left", "right"))
    a, b = link_tiles(values[own == left], None if left[0] == right[0] else values[own == right])
    return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within the radius."""
    spark = fingerprints.sparkSession
    parts = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * k).bitwiseAND(F.lit(0xFFFF))) for k in range(PARTS)]
    cell = sum((part * 17**k for k, part in enumerate(parts)), F.lit(0)).cast("int")
    placed = fingerprints.select("fingerprint", cell.alias("cell"))
    cells = placed.groupBy("cell").count().toArrow()
    if not len(cells):
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    ids, weights = cells.column("cell").to_numpy(), cells.column("count").to_numpy()
    counts = ids[:, None] // 17 ** np.arange(PARTS) % 17
    limit = int(np.clip(weights.sum() // TILES, SMALLEST_TILE, LARGEST_TILE))
    homes, boxes = [], []
    for rows in _halves(counts, weights, limit):
        shares = -(-int(weights[rows].sum()) // limit)
        homes += [(int(i), len(boxes), shares) for i in ids[rows]]
        boxes += [(counts[rows].min(axis=0), counts[rows].max(axis=0))] * shares
    low, high = (np.array(side) for side in zip(*boxes))
    partners = [np.flatnonzero(_gaps(low[i], high[i], low, high) <= RADIUS).tolist() for i in range(len(boxes))]
    home = F.broadcast(spark.createDataFrame(homes, "cell int, first int, shares int"))
    partner = F.broadcast(spark.createDataFrame(list(enumerate(partners)), "own int, partners array<int>"))
    dealt = placed.join(home, "cell").select("fingerprint", (F.col("first") + F.pmod(F.xxhash64("fingerprint"), "shares")).cast("int").alias("own"))
    sent = dealt.join(partner, "own").select("fingerprint", "own", F.explode("partners").alias("other"))
    pairs = sent.select("fingerprint", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    return pairs.groupBy("left", "right").applyInArrow(_link_group, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``RADIUS`` differing bits.

    ``docs`` needs doc_id and text; other columns are ignored. ASCII letters are
    lower-cased and words split at ASCII white space; a shingle is four words joined
    by spaces, or all words if there are fewer. Returns one row per input row:
    doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest doc_id
    that links reach). Texts without words, null ones included, have the
    fingerprint zero and are linked like any other. Repeated rows stay; a null
    doc_id is never the smallest.
    """
    signed = materialize(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _sign, "doc_id long, fingerprint long"), "simhash")
    classes = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    labels = connected_components(fingerprint_links(classes)).withColumnRenamed("node", "fingerprint")
    grouped = classes.join(labels, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "label").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return signed.join(component, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar fingerprints, over the whole documents table."""
    return simhash_groups(read_table(spark, folder, "documents"))
