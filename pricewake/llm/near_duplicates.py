"""Near-duplicate documents: an exact Jaccard join in metric space.

Jaccard distance obeys the triangle inequality, so pivot documents can split a
collection into Voronoi regions whose members need comparing only with the
near edge of other regions. Most documents, however, lie at distance one from
nearly everything, where pivots separate nothing. The collection is therefore
first cut into islands that links do not cross, and the pivots then work inside
each island:

1. Documents with equal shingle sets collapse into one class.
2. Min-hash bands connect every class to the smallest class it shares a band
   with. The connected components are the islands. Two sets at the similarity
   threshold share no band with a probability of about 1e-11.
3. Inside an island every pivot takes the documents within the threshold into
   its region. Links between two regions are looked for only where the triangle
   inequality leaves room, and every link is checked on the full sets.

An island too large for one task is cut into parts, and each pair of parts is
joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewake.llm.components import connected_components
from pricewake.llm.tables import DOCUMENT_COLUMNS, map_arrow, materialize, mostly_among, read_table
from pricewake.llm.words import LOWER, SPACED, mix, shingle_sets, text_slices

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 64, 5
#: Shingles and documents of an island that one task joins at once.
PART_SHINGLES, PART_DOCUMENTS = 2_000_000, 4096

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_ADDENDS = np.random.Generator(np.random.PCG64(9)).integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_BAND_WEIGHTS = np.random.Generator(np.random.PCG64(8)).integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _class_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a shingle set, the same for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per min-hash band; similar sets share some of them."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(smallest, (low[at:at + 256, None] * _MULTIPLIERS + _ADDENDS).min(axis=0), out=smallest)
    rows = smallest.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mix((rows * _BAND_WEIGHTS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _thin_bands(classes: np.ndarray, keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Leave each band key to the smallest class of the batch that has it.

    The other classes with that key link to this one instead, so however
    many documents share a band, each batch passes it on once. Returns two lists
    per row, band keys and linked classes; later copies of a class have neither.
    """
    rows = np.unique(classes, return_index=True)[1]
    owner, flat = np.repeat(rows, keys.shape[1]), keys[rows].ravel()
    _, first, place = np.unique(flat, return_index=True, return_inverse=True)
    centre = owner[first][place]
    own = centre == owner
    pairs = np.unique(np.column_stack((owner[~own], centre[~own])), axis=0)

    def lists(holders: np.ndarray, values: np.ndarray) -> pa.Array:
        order = np.argsort(holders, kind="stable")
        ends = np.cumsum(np.bincount(holders, minlength=len(classes)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values[order], pa.int64()))

    return lists(owner[own], flat[own]), lists(pairs[:, 0], classes[pairs[:, 1]])


def _sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes, classes, keys = [], [], []
    for _, data, borders in text_slices(batch.column("text")):
        for shingles in shingle_sets(LOWER[data], borders, SPACED, SHINGLE_WORDS):
            sizes.append(len(shingles))
            classes.append(_class_id(shingles))
            if len(shingles):
                keys.append(_band_keys(shingles))
    full = np.flatnonzero(sizes)
    bands, links = _thin_bands(np.array(classes, dtype=np.int64)[full], np.array(keys, dtype=np.int64).reshape(-1, BANDS))
    # Documents without shingles take part in no band.
    place = np.full(len(sizes), -1)
    place[full] = np.arange(len(full))
    at = pa.array(place, pa.int64(), mask=place < 0)
    yield pa.RecordBatch.from_pydict({
        "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "class_id": pa.array(classes, pa.int64()),
        "bands": bands.take(at), "links": links.take(at),
    })


def _shingle_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first, data, borders in text_slices(batch.column("text")):
        sets = shingle_sets(LOWER[data], borders, SPACED, SHINGLE_WORDS)
        ids = [_class_id(s) for s in sets]
        rows = [i for i, wanted in enumerate(batch.column("class_id").slice(first, len(sets)).to_pylist()) if wanted == ids[i]]
        yield pa.RecordBatch.from_pydict({
            "island": batch.column("island").slice(first, len(sets)).take(pa.array(rows, pa.int64())),
            "parts": batch.column("parts").slice(first, len(sets)).take(pa.array(rows, pa.int64())),
            "class_id": pa.array([ids[i] for i in rows], pa.int64()),
            "shingles": pa.array([sets[i].tobytes() for i in rows], pa.binary()),
        })


def find_links(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets connected by pairs above the threshold.

    Not every similar pair is listed: a pair whose ends are connected anyway may
    be left out. The sets are non-empty, distinct and sorted.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(count, dtype=np.int32), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders = owner[order]
    column_start = np.concatenate(([0], np.cumsum(np.bincount(column))))
    set_start = np.concatenate(([0], np.cumsum(sizes)))
    root = np.arange(count)
    links: list[tuple[int, int]] = []

    def shared_with(i: int) -> np.ndarray:
        own = column[set_start[i]:set_start[i + 1]]
        starts, lengths = column_start[own], column_start[own + 1] - column_start[own]
        at = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=count)

    def connect(i: int, others: np.ndarray) -> None:
        for j in others[np.unique(root[others], return_index=True)[1]].tolist():
            if root[i] != root[j]:
                links.append((i, j))
                root[root == root[j]] = root[i]

    # Every set becomes a pivot or joins the region of an earlier one.
    home = np.full(count, -1)
    distance: dict[int, np.ndarray] = {}
    for pivot in range(count):
        if home[pivot] >= 0:
            continue
        shared = shared_with(pivot)
        union = sizes + sizes[pivot] - shared
        near = 100 * shared >= percent * union
        connect(pivot, np.flatnonzero(near))
        distance[pivot] = (1 - shared / union).astype(np.float32)
        home[near & (home < 0)] = pivot
        home[pivot] = pivot
    # All links of pivots are known. Two members of different regions can be
    # linked only inside the window that the triangle inequality leaves.
    member = home != np.arange(count)
    reach = 1 - percent / 100 + 1e-5
    for i in np.flatnonzero(member).tolist():
        from_home = distance[int(home[i])]
        window = member & (root != root[i]) & (from_home <= from_home[i] + reach)
        if window.any():
            shared = shared_with(i)
            connect(i, np.flatnonzero(window & (100 * shared >= percent * (sizes + sizes[i] - shared))))
    return links


def _join_part(table: pa.Table) -> pa.Table:
    ids = table.column("class_id").to_numpy()
    _, rows = np.unique(ids, return_index=True)
    shingles = table.column("shingles").to_pylist()
    links = find_links([np.frombuffer(shingles[i], dtype=np.uint64) for i in rows])
    return pa.table({"a": pa.array([ids[rows[i]] for i, _ in links], pa.int64()), "b": pa.array([ids[rows[j]] for _, j in links], pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents connected by links of Jaccard similarity 0.8 or more.

    ``docs`` needs doc_id and text; other columns are ignored. ASCII letters are
    lower-cased, words are split at ASCII white space, and a document's set holds
    its distinct runs of five words (one run of all words if it has fewer).
    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach). A null or wordless text has no shingles and is
    linked with nothing. Repeated rows stay; rows without doc_id keep a null id.
    """
    signed = materialize(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _sign,
                                   "doc_id long, n_shingles long, class_id long, bands array<long>, links array<long>"), "near-duplicates")
    full = signed.filter("n_shingles > 0")
    classes = materialize(full.groupBy("class_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles")), "near-duplicates")

    postings = full.select("class_id", F.explode("bands").alias("band"))
    centred = postings.select("class_id", F.min("class_id").over(Window.partitionBy("band")).alias("centre")).filter("centre != class_id")
    near = centred.unionAll(full.select("class_id", F.explode("links")))
    islands = connected_components(near.toDF("a", "b"))
    members = islands.select(F.col("node").alias("class_id"), F.col("label").alias("island")).join(classes, "class_id")
    members = materialize(members, "near-duplicates")
    sizes = members.groupBy("island").agg(F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_DOCUMENTS)).cast("int").alias("parts"))
    # Stored, so that Spark knows its size before it decides whether to move the texts.
    wanted = materialize(members.join(sizes, "island").select(F.col("first_id").alias("doc_id"), "class_id", "island", "parts"), "near-duplicates")

    # The smallest document of each class brings its shingles to the join. Other texts stay where they are.
    texts = mostly_among(docs.select(F.col("doc_id").cast("long"), "text"), wanted, "doc_id").join(wanted, "doc_id").select("class_id", "island", "parts", "text")
    sets = map_arrow(texts, _shingle_rows, "island long, parts int, class_id long, shingles binary")
    part = F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    sets = sets.withColumn("own", part).withColumn("other", other)
    sets = sets.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
    links = sets.select("island", "left", "right", "class_id", "shingles").groupBy("island", "left", "right").applyInArrow(_join_part, "a long, b long")

    labels = connected_components(links).withColumnRenamed("node", "class_id")
    grouped = classes.join(labels, "class_id", "left").select("class_id", "first_id", F.coalesce("label", "class_id").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "label").select("class_id", "component_id")
    joined = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).alias("class_id")).join(component, "class_id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: the smallest doc_id of each group stays.

    Repeated rows of a kept doc_id are copies too, so one of them stays. Rows
    without doc_id cannot be told apart and all stay.
    """
    firsts = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    identified = docs.select(*DOCUMENT_COLUMNS).filter("doc_id IS NOT NULL").join(firsts, "doc_id", "left_semi")
    return identified.dropDuplicates(["doc_id"]).unionByName(docs.select(*DOCUMENT_COLUMNS).filter("doc_id IS NULL"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
