"""Toxic passages, tagged by a linear-chain conditional random field.

Labels exist for whole documents, so token labels are derived first: a word, or
the beginning of a word, that turns up in toxic documents far beyond chance marks
its tokens as toxic. The field learns from these tokens and their neighbours in
the sentence. Forward-backward marginals then give every token a probability;
the strongest one scores the document and the likely ones mark the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import DOCUMENT_COLUMNS, drawn_share, id_bucket, map_arrow, materialize, read_table
from pricewake.llm.words import ALPHANUMERIC, LOWER, find_words, hash_ranges, mix, text_slices

FEATURES = 1 << 19
#: Lengths in bytes of the word beginnings that count as features.
PREFIXES = (4, 5, 6)
#: About so many labelled documents, drawn by a hash of their id, are learned from.
TRAINING_DOCUMENTS = 6_000
#: Times the field is fitted again with the clean sentences it got wrong.
CORRECTIONS = 1
#: Sentences longer than this are tagged in runs of this many words.
LONGEST_RUN = 64
THRESHOLD = 0.5
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """The words of several texts, cut into sentences."""

    features: np.ndarray  # (words, features per word)
    first: np.ndarray  # first word of each sentence, then the number of words
    texts: np.ndarray  # first word of each text, then the number of words
    starts: np.ndarray  # byte offsets of the words
    ends: np.ndarray


def read_sentences(data: np.ndarray, borders: np.ndarray) -> Sentences:
    data = LOWER[data]
    starts, ends, texts = find_words(data, borders, ALPHANUMERIC)
    hashes = hash_ranges(data, starts, ends, *(np.minimum(ends, starts + length) for length in PREFIXES))
    # A whole word and the same letters as a beginning are different features.
    hashes[0] = hashes[0] >> np.uint64(7)
    features = np.stack(hashes, axis=1)
    begins = np.zeros(len(starts), dtype=bool)
    begins[texts[:-1][texts[:-1] < len(starts)]] = True
    closed = np.concatenate(([0], np.cumsum(_ENDS[data])))
    begins[1:] |= closed[starts[1:]] > closed[ends[:-1]]
    opened = np.flatnonzero(begins)
    place = np.arange(len(starts)) - opened[np.cumsum(begins) - 1] if len(starts) else starts
    begins |= place % LONGEST_RUN == 0
    return Sentences((features % np.uint64(FEATURES)).astype(np.int32), np.append(np.flatnonzero(begins), len(starts)), texts, starts, ends)


@dataclass
class ToxicityModel:
    """Scores of the toxic state against the clean one, and of state changes."""

    weights: np.ndarray  # by feature
    bias: float
    moves: np.ndarray  # (from, to)
    cut: float = 0.5  # the marginal that separates toxic documents from clean ones

    def calibrated(self, marginal: np.ndarray) -> np.ndarray:
        """Marginals on a scale where ``cut`` is one half."""
        odds = marginal * (1 - self.cut)
        return odds / np.maximum(odds + (1 - marginal) * self.cut, 1e-300)

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each word to be toxic, given its whole sentence."""
        return _forward_backward(self.weights[features].sum(axis=1) + self.bias, first, self.moves)[0]


def _forward_backward(toxic: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state and expected numbers of state changes.

    All sentences advance together, one word at a step, longest ones first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = [int(np.searchsorted(-lengths, -step, "left")) for step in range(longest)]
    emit = np.stack((np.ones(len(toxic)), np.exp(np.clip(toxic, -30, 30))), axis=1)
    step_weight = np.exp(moves)
    ahead, behind, changes = np.empty_like(emit), np.ones_like(emit), np.zeros((2, 2))
    for step in range(longest):
        at = begin[:running[step]] + step
        value = emit[at] * (ahead[at - 1] @ step_weight if step else 1.0)
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(longest - 1, 0, -1):
        at = begin[:running[step]] + step
        carried = emit[at] * behind[at]
        pair = ahead[at - 1][:, :, None] * step_weight * carried[:, None, :]
        changes += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = carried @ step_weight.T
        behind[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), changes


def fit_field(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, rounds: int = 50, rate: float = 0.5, decay: float = 1e-4) -> ToxicityModel:
    """Maximum likelihood by gradient steps with a rate per weight (AdaGrad)."""
    # Many toxic words are new ones with a known beginning. So for some words only
    # the shorter beginnings are shown; feature 0 stands for what is hidden.
    if not toxic.any():
        return ToxicityModel(np.zeros(FEATURES, dtype=np.float32), -30.0, np.zeros((2, 2)))
    shown = np.random.default_rng(0).integers(1, features.shape[1], len(features))
    hidden = np.arange(features.shape[1]) > shown[:, None]
    hidden[:, 0] = shown < features.shape[1] - 1
    features = np.where(hidden, 0, features)
    weights, tail = np.zeros(FEATURES), np.zeros(5)
    seen, seen_tail = np.full(FEATURES, 1e-8), np.full(5, 1e-8)
    inside = np.ones(len(toxic), dtype=bool)
    inside[first[:-1]] = False
    after = np.flatnonzero(inside)
    observed = np.bincount(2 * toxic[after - 1] + toxic[after], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        model = ToxicityModel(weights, tail[0], tail[1:].reshape(2, 2))
        marginal, changes = _forward_backward(model.weights[features].sum(axis=1) + model.bias, first, model.moves)
        missing = toxic - marginal
        slope = np.bincount(features.ravel(), np.repeat(missing, features.shape[1]), FEATURES) - decay * weights
        slope_tail = np.concatenate(([missing.sum()], (observed - changes).ravel())) - decay * tail
        slope[0] = 0
        seen += slope**2
        seen_tail += slope_tail**2
        weights += rate * slope / np.sqrt(seen)
        tail += rate * slope_tail / np.sqrt(seen_tail)
    return ToxicityModel(weights.astype(np.float32), float(tail[0]), tail[1:].reshape(2, 2))


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Features that toxic documents have far more often than chance allows.

    They must also turn up in one toxic document of 50: the words of a single text
    that was copied many times tell nothing.
    """
    share = n_toxic / max(1, n_toxic + n_clean)
    total = toxic + clean
    expected = np.maximum(total * share, 1e-9)
    surprise = toxic * np.log(np.maximum(toxic, 1e-9) / expected) + clean * np.log(np.maximum(clean, 1e-9) / np.maximum(total - expected, 1e-9))
    often = toxic / max(1, n_toxic) > 20 * clean / max(1, n_clean)
    return (toxic >= max(3, n_toxic / 50)) & often & (surprise > 6)


def train_toxicity(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the texts of about ``size`` labelled documents.

    ``labels`` has doc_id and toxic (0, 1 or null for unknown). Without toxic or
    without clean examples the model finds every text clean.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = size / max(size, known.count())
    # The draw has about ``size`` rows of two numbers, whatever the corpus.
    drawn = F.broadcast(known.filter(drawn_share("doc_id", share)))
    sample = materialize(docs.select("doc_id", "text").filter("text IS NOT NULL").join(drawn, "doc_id").select("text", "toxic"), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sizes = np.zeros((2, FEATURES), dtype=np.int32), np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for first, data, borders in text_slices(batch.column("text")):
                words = read_sentences(data, borders)
                for k, (a, b) in enumerate(zip(words.texts[:-1], words.texts[1:])):
                    label = int(toxic[first + k] > 0)
                    found[label, np.unique(words.features[a:b])] += 1
                    sizes[label] += 1
        # Clean documents count for all features: another task may have the toxic ones.
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.append(used, -1), pa.int64()),
            "in_toxic": pa.array(np.append(found[1][used], sizes[1]), pa.int64()), "in_clean": pa.array(np.append(found[0][used], sizes[0]), pa.int64())})

    parts = sample.rdd.getNumPartitions()
    counts = sample.coalesce(min(parts, 16)).mapInArrow(count, "feature long, in_toxic long, in_clean long").groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    table = np.array([tuple(row) for row in counts.filter("feature < 0 OR in_toxic > 0").collect()], dtype=np.int64).reshape(-1, 3)
    whole = table[table[:, 0] < 0].sum(axis=0)
    table = table[table[:, 0] >= 0]
    marked = np.zeros(FEATURES, dtype=bool)
    marked[table[:, 0]] = _telling(table[:, 1], table[:, 2], int(whole[1]), int(whole[2]))

    def examples(batch: pa.RecordBatch, model: ToxicityModel | None = None) -> Iterator[pa.RecordBatch]:
        """Sentences to learn from: toxic ones, and one of every clean text, drawn by a hash.

        With a model, the sentences of clean texts that it finds toxic instead.
        """
        toxic = batch.column("toxic").to_numpy() > 0
        for first, data, borders in text_slices(batch.column("text")):
            words = read_sentences(data, borders)
            if not len(words.features):
                continue
            text_of = np.searchsorted(words.texts, words.first[:-1], "right") - 1
            label = toxic[first + text_of]
            hit = marked[words.features].any(axis=1)
            if model is None:
                content = mix(np.add.reduceat(words.features[:, 0].astype(np.uint64), words.first[:-1]))
                drawn_first = np.lexsort((content, text_of))[np.concatenate(([True], text_of[1:] != text_of[:-1]))]
                chosen = label & np.logical_or.reduceat(hit, words.first[:-1])
                chosen[drawn_first[~label[drawn_first]]] = True
            else:
                chosen = ~label & (np.maximum.reduceat(model.marginals(words.features, words.first), words.first[:-1]) > THRESHOLD / 5)
            rows = [(words.first[k], words.first[k + 1], label[k]) for k in np.flatnonzero(chosen)]
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([words.features[i:j].tobytes() for i, j, _ in rows], pa.binary()),
                "toxic": pa.array([(hit[i:j] & own).astype(np.int8).tobytes() for i, j, own in rows], pa.binary())})

    rows, model = [], None
    for _ in range(1 + CORRECTIONS):
        rows += map_arrow(sample, partial(examples, model=model), "features binary, toxic binary").collect()
        features = np.frombuffer(b"".join(row.features for row in rows), dtype=np.int32).reshape(-1, 1 + len(PREFIXES))
        toxic = np.frombuffer(b"".join(row.toxic for row in rows), dtype=np.int8).astype(np.int64)
        model = fit_field(features, np.cumsum([0, *(len(row.toxic) for row in rows)]), toxic)

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, scores, _, _ in _score(model, batch.column("text")):
            yield pa.RecordBatch.from_pydict({"score": scores, "toxic": batch.column("toxic").slice(first, len(scores)).cast(pa.int32())})

    judged = np.array(map_arrow(sample, judge, "score double, toxic int").collect(), dtype=float).reshape(-1, 2)
    return replace(model, cut=_best_cut(judged[:, 0], judged[:, 1] > 0))


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """One half, or a higher score that leaves fewer documents on the wrong side.

    It is never lower, so that a few hard examples don't make every text toxic.
    """
    scores, toxic = np.append(scores, 1.0), np.append(toxic, True)
    order = np.argsort(scores, kind="stable")
    scores, toxic = scores[order], toxic[order]
    missed = np.cumsum(toxic) - toxic
    wrong = missed + np.cumsum(~toxic[::-1])[::-1]  # if everything from this score on is toxic
    first = int(np.searchsorted(scores, THRESHOLD))
    best = first + int(wrong[first:].argmin())
    below = max(THRESHOLD, scores[best - 1]) if best > first else THRESHOLD
    return float(min(1 - 1e-6, (below + scores[best]) / 2)) if best > first else THRESHOLD


def _score(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, Sentences, np.ndarray]]:
    for first, data, borders in text_slices(texts, 1 << 20):
        words = read_sentences(data, borders)
        marginal = model.calibrated(model.marginals(words.features, words.first))
        scores = np.zeros(len(borders) - 1)
        filled = np.flatnonzero(np.diff(words.texts))
        if len(filled):
            scores[filled] = np.maximum.reduceat(marginal, words.texts[filled])
        yield first, np.clip(scores, 0, 1), words, marginal


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and toxic spans per row, from the text alone.

    ``spans`` lists the UTF-8 byte offsets (start, end) of the words that are more
    likely toxic than not. A null or wordless text has score 0 and no spans.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, scores, words, marginal in _score(shared.value, batch.column("text")):
            spans: list[list[dict[str, int]]] = [[] for _ in scores]
            lengths = pc.binary_length(batch.column("text").slice(first, len(scores)).cast(pa.large_string())).fill_null(0).to_numpy()
            base = np.cumsum(lengths) - lengths
            for i in np.flatnonzero(marginal >= THRESHOLD):
                owner = int(np.searchsorted(words.texts, i, "right")) - 1
                spans[owner].append({"start": int(words.starts[i] - base[owner]), "end": int(words.ends[i] - base[owner])})
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, len(scores)), "score": pa.array(scores, pa.float64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold, in their own columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*DOCUMENT_COLUMNS)

    def clean(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, scores, _, _ in _score(shared.value, batch.column("text")):
            yield batch.slice(first, len(scores)).filter(pa.array(scores < THRESHOLD))

    return map_arrow(kept, clean, kept.schema)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table; a fifth of the ids is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False))
    found = toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
