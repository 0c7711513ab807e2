"""Interleaving sources to target weights with Pfair scheduling.

A source of weight a/L owes the training stream a of every L blocks. Its j-th
block is released at j*L/a and due at (j+1)*L/a, and in every slot the released
block with the earliest deadline goes first. All blocks then meet their
deadlines, so the number of blocks a source has had never differs from its
target by a whole block. L is far larger than any stream, so that rounding the
weights to multiples of 1/L does not add up to anything either.

A source is cut into blocks by running sums of its documents' lengths, in the
order of a hash, so that the bound holds for characters and not only for slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewake.llm.tables import DOCUMENT_COLUMNS, materialize, read_table
from pricewake.operators.sequence import cumulative_sums

#: Characters in a block of one source.
BLOCK_CHARS = 100_000
#: Slots in a period: weights are rounded to multiples of 1/PERIOD.
PERIOD = 1 << 40
#: A source's rows are summed up in cells of about one block, or so many rows if they are short.
CELL_ROWS = 1000
#: So many cells of a source are summed up in one task.
CELLS_PER_SUM = 4096
#: Most cells whose block starts are broadcast; beyond it Spark picks the join.
BROADCAST_CELLS = 500_000
#: Default weights are a source's characters to this power: small sources gain.
FLATTENING = 0.7


def whole_shares(weights: dict[object, float], period: int) -> dict[object, int]:
    """Slots per period for each source: at least one each, ``period`` in all."""
    total = sum(weights.values())
    exact = {key: weight * period / total for key, weight in weights.items()}
    shares = {key: max(1, int(value)) for key, value in exact.items()}
    by_need = sorted(exact, key=lambda key: (shares[key] - exact[key], str(key)))
    left = period - sum(shares.values())
    for key in by_need[:max(0, left)]:
        shares[key] += 1
    while sum(shares.values()) > period:
        shares[max(shares, key=lambda key: (shares[key] - exact[key] if shares[key] > 1 else -1, str(key)))] -= 1
    return shares


def pfair_slots(shares: dict[object, int], blocks: dict[object, int]) -> Iterator[tuple[object, int, int]]:
    """Source, number and slot of the first ``blocks`` blocks of each source, earliest deadline first."""
    period = sum(shares.values())
    keys = sorted(shares, key=str)
    # A source's next block has a later deadline than the one before it, so one of each is enough.
    waiting = [(0, rank, 0) for rank, key in enumerate(keys) if blocks[key]]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, rank, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[keys[rank]]), rank, block))
        _, rank, block = heapq.heappop(ready)
        yield keys[rank], block, slot
        if block + 1 < blocks[keys[rank]]:
            heapq.heappush(waiting, ((block + 1) * period // shares[keys[rank]], rank, block + 1))
        slot += 1


def _schedule(spark: SparkSession, shares: dict[int, int], blocks: dict[int, int]) -> DataFrame:
    """The slots as rows (number, block, slot). One task yields them and holds one block per source."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(batch.num_rows):
                for rows in batched(pfair_slots(shares, blocks), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], ["number", "block", "slot"])

    return spark.range(0, 1, 1, 1).mapInArrow(slots, "number long, block long, slot long")


def _block_starts(lengths: DataFrame, block_chars: int) -> DataFrame:
    """A row (number, cell, block, first) for each block with rows in a cell: the smallest key there that belongs to it.

    ``lengths`` has the number of the source, cell, key and chars of every row. A
    source's rows follow one another by cell and key, and a row belongs to the
    block that its first character falls into.
    """
    rows = lengths.groupBy("number", "cell", "key").agg(F.sum("chars").alias("chars"))
    cells = rows.groupBy("number", "cell").agg(F.sum("chars").alias("chars"))
    before = cumulative_sums(cells, ["number"], "cell", ["chars"], CELLS_PER_SUM).select("number", "cell", (F.col("cum_chars") - F.col("chars")).alias("before"))
    earlier = Window.partitionBy("number", "cell").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("chars").over(earlier), F.lit(0))).join(before, ["number", "cell"])
    block = F.floor((F.col("before") + F.col("inside")) / block_chars).alias("block")
    return rows.groupBy("number", "cell", block).agg(F.min("key").alias("first"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every row its place in the training stream.

    ``docs`` needs doc_id, text and source; all columns are kept and ``block``
    (number within the source) and ``slot`` (place of the block in the stream)
    are added or replaced. A source's rows are put in the order of a hash and cut
    into blocks of ``block_chars`` characters. A row belongs to the block it
    starts in, so a text longer than a block leaves the next ones empty. Rows that
    share both doc_id and text share a block. Every row has exactly one slot: once
    a source has run out, its slots stay empty and the others go on in proportion.
    ``weights`` name target shares; a source not named there has no place in the
    mix and raises an error. By default a source weighs its characters to the
    power 0.7. A null source counts as a source, a null text as an empty one.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "text")
    chars = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    lengths = materialize(docs.select("source", key.alias("key"), chars.alias("chars")), "mixing")
    # One row per source comes to the driver.
    found = lengths.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = {row.source: row.chars for row in found}
    if weights is None:
        weights = {source: max(1, chars) ** FLATTENING for source, chars in sizes.items()}
    unknown = [source for source in sizes if weights.get(source, 0) <= 0]
    if unknown:
        raise ValueError(f"sources without a positive weight: {sorted(map(str, unknown))[:10]}")
    shares = whole_shares({number: weights[source] for number, source in enumerate(sizes)}, PERIOD) if sizes else {}
    # Empty texts at the end of a source can start one block further on.
    blocks = {number: chars // block_chars + 1 for number, chars in enumerate(sizes.values())}

    cells = {row.source: row.chars // block_chars + row.rows // CELL_ROWS + 1 for row in found}
    sources = F.broadcast(spark.createDataFrame([(source, number, cells[source]) for number, source in enumerate(sizes)],
                                                "mixed_source string, mixed_number long, mixed_cells long"))
    same_source = F.col("source").eqNullSafe(F.col("mixed_source"))
    cell = F.pmod("key", "mixed_cells").alias("cell")
    starts = _block_starts(lengths.join(sources, same_source).select(F.col("mixed_number").alias("number"), cell, "key", "chars"), block_chars)
    placed = starts.join(_schedule(spark, shares, blocks), ["number", "block"]).select("number", "cell", F.struct("first", "block", "slot").alias("start"))
    plan = placed.groupBy(F.col("number").alias("mixed_number"), F.col("cell").alias("mixed_cell")).agg(F.array_sort(F.collect_list("start")).alias("mixed_starts"))
    plan = materialize(plan, "mixing")
    # Sent to all tasks, no document moves.
    if sum(cells.values()) <= BROADCAST_CELLS:
        plan = F.broadcast(plan)
    rows = docs.drop("block", "slot").join(sources, same_source).withColumn("mixed_key", key)
    rows = rows.withColumn("mixed_cell", F.pmod("mixed_key", "mixed_cells")).join(plan, ["mixed_number", "mixed_cell"])
    place = F.element_at(F.filter("mixed_starts", lambda start: start["first"] <= F.col("mixed_key")), -1)
    rows = rows.withColumn("mixed_place", place).withColumn("block", F.col("mixed_place.block")).withColumn("slot", F.col("mixed_place.slot"))
    return rows.select(*[name for name in docs.columns if name not in ("block", "slot")], "block", "slot")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All documents, written out in the order of the mix."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id").select(*DOCUMENT_COLUMNS)


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document of the documents table in the mixed stream."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "block", "slot")
