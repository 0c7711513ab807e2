"""Lines that repeat an earlier line of the corpus, found by an exact set-similarity join.

A line is the set of its lower-cased words. All sets order their words by one
global rule, rarest first. Two sets with a Jaccard similarity of 0.8 or more then
share a word among their first few, so only these few are joined. A shared word
late in one of the lines, or very different lengths, rules a pair out; the words
of the rest are compared in full. Tasks split and order the words in numpy, Spark
joins and aggregates do everything else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import map_arrow, materialize, read_table
from pricewake.llm.words import SPACED, find_words, hash_words, mix, text_slices

MIN_PERCENT = 80
#: Word counts are kept in so many hashed cells, a fixed size whatever the corpus.
COUNT_CELLS, _CHUNKS = 1 << 20, 16
#: So many of a set's rarest shared words lead to the earlier sets it is first compared with.
SETTLING_WORDS = 3
#: Words are ordered by the level of their count, then by so many bits of their hash.
#: Two words of equal rank only cause a comparison in vain.
_ORDER_BITS = 32


def _word_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, distinct word hashes, their text, and the first word of each text."""
    for first, data, borders in text_slices(texts):
        starts, ends, begin = find_words(data, borders, SPACED)
        words = hash_words(data, starts, ends)
        owner = np.repeat(np.arange(len(borders) - 1), np.diff(begin))
        words = words[np.lexsort((words, owner))]
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        words, owner = words[new], owner[new]
        yield first, words, owner, np.searchsorted(owner, np.arange(len(borders)))


def _identify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Lines with an id of their word set, null if they have no words."""
    for first, words, _, begin in _word_sets(batch.column("text")):
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(words), dtype=np.uint64)))
        sizes = np.diff(begin)
        ids = mix(sums[begin[1:]] - sums[begin[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        rows = batch.slice(first, len(sizes))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, mask=sizes == 0)], [*rows.schema.names, "set_id"])


def _rarity_levels(texts: DataFrame) -> np.ndarray:
    """For each cell of word hashes a level that grows with the number of words in it; 0 for a single one."""
    width = COUNT_CELLS // _CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            for _, data, borders in text_slices(batch.column("text")):
                words = hash_words(data, *find_words(data, borders, SPACED)[:2])
                total += np.bincount((words % np.uint64(COUNT_CELLS)).astype(np.int64), minlength=COUNT_CELLS)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(_CHUNKS), pa.int32()), "data": [part.tobytes() for part in total.reshape(_CHUNKS, -1)]})

    def level(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.int64)
        for batch in parts:
            for data in batch.column("data").to_pylist():
                total += np.frombuffer(data, dtype=np.int64)
        levels = np.round(4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()), "data": [levels.tobytes()]})

    schema = "chunk int, data binary"
    levels = texts.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(level, schema).collect()
    return np.frombuffer(b"".join(bytes(row.data) for row in sorted(levels)), dtype=np.uint8)


def _distinct_sets(lines: DataFrame) -> DataFrame:
    """One row per word set: set_id, its first ``place``, and ``at``, which numbers the sets by their first place."""
    place = F.min(F.struct("doc_id", "row", "line")).alias("place")
    sets = lines.select("doc_id", "row", "line", "set_id").groupBy("set_id").agg(place)
    return materialize(sets.orderBy("place").withColumn("at", F.monotonically_increasing_id()), "line-duplicates")


def _describe_sets(lines: DataFrame, sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """For each set (``at``) its text, size, signature and the words that similar sets must share one of.

    The signature has a bit for each of 64 word classes: whether the set holds an
    odd number of them. Two signatures differ in no more bits than the sets in words.
    """
    shared = lines.sparkSession.sparkContext.broadcast(levels)

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, words, owner, begin in _word_sets(batch.column("text")):
            sizes = np.diff(begin)
            rank = shared.value[words % np.uint64(COUNT_CELLS)].astype(np.int64) << _ORDER_BITS
            rank |= (words >> np.uint64(64 - _ORDER_BITS)).astype(np.int64)
            rank = rank[np.lexsort((rank, owner))]
            needed = sizes - (sizes * MIN_PERCENT + 99) // 100 + 1
            leading = np.arange(len(words)) - begin[owner] < needed[owner]
            bits = np.bitwise_xor.reduceat(np.uint64(1) << (words & np.uint64(63)), begin[:-1])
            rows = batch.slice(first, len(sizes))
            yield pa.RecordBatch.from_pydict({
                "at": rows.column("at"), "text": rows.column("text"), "size": pa.array(sizes, pa.int32()), "signature": pa.array(bits.view(np.int64)),
                "first": pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(needed))), pa.int32()), pa.array(rank[leading]))})

    # Rows are known by their content here, as the texts are read again. Repeated
    # rows of a document may bring a set's text twice, which changes no result.
    document = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("document")
    places = sets.select("set_id", "place.*", "at").select("set_id", document, "line", "at")
    texts = lines.select("set_id", document, "line", "text").join(places, ["set_id", "document", "line"]).select("at", "text")
    described = map_arrow(texts, describe, "at long, text string, size int, signature long, first array<long>")
    return materialize(described, "line-duplicates", "zstd")


def _may_be_similar(a: str, b: str) -> Column:
    """Whether the sizes and signatures of two sets allow a similarity above the threshold."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    lengths = 100 * F.least(f"{a}.size", f"{b}.size") >= MIN_PERCENT * F.greatest(f"{a}.size", f"{b}.size")
    different = F.bit_count(F.col(f"{a}.signature").bitwiseXOR(F.col(f"{b}.signature")))
    return lengths & ((100 + MIN_PERCENT) * different <= (100 - MIN_PERCENT) * sizes)


def _similar_to_earlier(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets (``at``) whose full comparison with an earlier one, in pairs (at, earlier), passes the threshold."""
    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        near = []
        for at, left, right in zip(*(batch.column(name).to_pylist() for name in ("at", "left", "right"))):
            a, b = set(left.split()), set(right.split())
            if 100 * len(a & b) >= MIN_PERCENT * len(a | b):
                near.append(at)
        yield pa.RecordBatch.from_pydict({"at": pa.array(near, pa.int64())})

    pairs = materialize(pairs.distinct(), "line-duplicates")
    ids = pairs.select("at").union(pairs.select("earlier")).distinct()
    texts = materialize(sets.select("at", F.col("text").cast("binary").alias("left")).join(ids, "at", "left_semi").dropDuplicates(["at"]), "line-duplicates", "zstd")
    both = pairs.join(texts, "at").join(texts.select(F.col("at").alias("earlier"), F.col("left").alias("right")), "earlier")
    return materialize(map_arrow(both.select("at", "left", "right"), compare, "at long").distinct(), "line-duplicates")


def _repeating_sets(sets: DataFrame) -> DataFrame:
    """The sets (``at``) that resemble an earlier one.

    Each set is first compared with the earliest holder of each of its rarest
    words. That settles nearly all members of large groups, so the join that
    follows, of the sets still open with all earlier ones, does not pair them up.
    Words of a single line lead to no other and are left out.
    """
    # Below four words only equal sets are similar enough.
    sets = sets.filter("size >= 4")
    shared = F.filter("first", lambda word: word >= 1 << _ORDER_BITS)
    words = sets.select(F.struct("at", "size", "signature").alias("set"), F.explode(F.slice(shared, 1, SETTLING_WORDS)).alias("word"))
    holders = words.groupBy("word").agg(F.min("set").alias("holder"))
    met = words.join(holders, "word").filter((F.col("set.at") > F.col("holder.at")) & _may_be_similar("set", "holder"))
    settled = _similar_to_earlier(met.select("set.at", F.col("holder.at").alias("earlier")), sets)

    state = sets.drop("text").join(settled.withColumn("settled", F.lit(True)), "at", "left").withColumn("open", F.col("settled").isNull())
    words = state.select(F.struct("at", "size", "signature", "open").alias("set"), F.posexplode("first").alias("nth", "word"))
    words = words.filter(F.col("word") >= 1 << _ORDER_BITS)
    total = 100 + MIN_PERCENT
    # The smaller set of a pair shares one of even fewer first words.
    fewer = F.expr(f"set.size - (2 * {MIN_PERCENT} * set.size + {total - 1}) div {total} + 1")
    a = words.filter(F.col("nth") < fewer).select("word", F.col("nth").alias("nth_a"), F.col("set").alias("a"))
    b = words.select("word", F.col("nth").alias("nth_b"), F.col("set").alias("b"))
    smaller = F.struct("a.size", "a.at") < F.struct("b.size", "b.at")
    left = F.least(F.col("a.size") - F.col("nth_a"), F.col("b.size") - F.col("nth_b"))
    room = total * left >= MIN_PERCENT * (F.col("a.size") + F.col("b.size"))
    later_is_open = F.when(F.col("a.at") > F.col("b.at"), F.col("a.open")).otherwise(F.col("b.open"))
    met = a.join(b, "word").filter(smaller & later_is_open & room & _may_be_similar("a", "b"))
    found = _similar_to_earlier(met.select(F.greatest("a.at", "b.at").alias("at"), F.least("a.at", "b.at").alias("earlier")), sets)
    return settled.union(found)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that repeat an earlier line.

    ``docs`` needs doc_id and text; other columns are ignored. Lines are ordered
    by doc_id and then by their place. A line is repeated if any earlier one, kept
    or not, has a similar word set. Lines without words never are. Returns per
    input row doc_id, n_lines and repeated (line numbers from 0, ascending). A
    null text is one empty line. Null doc_ids come first, and of rows that share a
    doc_id one comes first as a whole.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    texts = map_arrow(lines, _identify, "row long, doc_id long, line int, text string, set_id long")
    lines = materialize(texts.select("row", "doc_id", "line", "set_id"), "line-duplicates")

    sets = _distinct_sets(lines.filter("set_id IS NOT NULL"))
    repeating = _repeating_sets(_describe_sets(texts, sets, _rarity_levels(rows))).withColumn("repeating", F.lit(True))
    first = sets.join(repeating, "at", "left").select("set_id", "place", "repeating")
    marked = lines.select("row", "doc_id", "line", "set_id").join(first, "set_id", "left")
    repeats = F.col("repeating") | (F.struct("doc_id", "row", "line") > F.col("place"))
    found = marked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(repeats, F.col("line")))).alias("repeated"))
    return found.select("doc_id", "n_lines", "repeated")


def without_lines(text: Column, repeated: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains(repeated, at)), "\n")


def run_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of the whole documents table."""
    return repeated_lines(read_table(spark, folder, "documents")).withColumn("n_repeated", F.size("repeated"))
