"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import drawn_share, id_bucket, map_arrow, read_table
from pricewake.llm.words import text_slices

BUCKETS = 1 << 16
GRAM_LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
#: About so many labelled documents are learned from; a corpus with fewer gives all.
TRAINING_DOCUMENTS = 40_000
_CHUNKS = 64
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed n-grams of each text's letters; none if it has no letter."""
    for _, data, borders in text_slices(texts):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        codes = _letters()[codes]
        at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[borders].tolist()
        grams, total = [], np.zeros(len(codes), dtype=np.uint32)
        for k, length in enumerate(GRAM_LENGTHS):
            total = total[:max(0, len(codes) - k)] + codes[k:] * _FACTORS[k]
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * length)
            grams.append(mixed >> np.uint32(16))
        for a, b in zip(at[:-1], at[1:]):
            if (codes[a:b] != 32).any():
                yield np.concatenate([g[a:max(a, b - n + 1)] for n, g in zip(GRAM_LENGTHS, grams)])
            else:
                yield np.zeros(0, dtype=np.uint32)


class LanguageModel:
    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        """``counts``: n-grams by language and bucket; ``documents``: by language."""
        self.languages = languages
        smooth = counts + SMOOTHING
        self.weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()
        self.prior = np.log(documents / documents.sum()) if len(documents) else documents

    def predict(self, grams: np.ndarray) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if not len(grams) or not self.languages:
            return "und", 0.0
        scores = self.prior + self.weights[grams].sum(axis=0, dtype=np.float64)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train_language_model(docs: DataFrame, size: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from text and lang of about ``size`` rows, drawn by a hash of the text.

    Rows without text or lang teach nothing.
    """
    labelled = docs.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    share = size / max(size, labelled.count())
    drawn = labelled.filter(drawn_share("text", share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, grams in zip(batch.column("lang").to_pylist(), gram_buckets(batch.column("text"))):
                total = found.setdefault(lang, np.zeros(BUCKETS + _CHUNKS, dtype=np.int64))
                total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                total[BUCKETS:] += 1
        for lang, total in found.items():
            parts = total[:BUCKETS].reshape(_CHUNKS, -1)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * _CHUNKS, "chunk": pa.array(range(_CHUNKS), pa.int32()),
                "documents": total[BUCKETS:], "counts": [part.tobytes() for part in parts],
            })

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, dtype=np.int64) for part in table.column("counts").to_pylist())
        return pa.table({"lang": [table.column("lang")[0].as_py()], "chunk": pa.array([table.column("chunk")[0].as_py()], pa.int32()),
                         "documents": [sum(table.column("documents").to_pylist())], "counts": [total.tobytes()]})

    schema = "lang string, chunk int, documents long, counts binary"
    rows = drawn.mapInArrow(count, schema).groupBy("lang", "chunk").applyInArrow(add, schema).collect()
    languages = sorted({row.lang for row in rows})
    counts, documents = np.zeros((len(languages), BUCKETS)), np.zeros(len(languages))
    width = BUCKETS // _CHUNKS
    for row in rows:
        k = languages.index(row.lang)
        counts[k, row.chunk * width:(row.chunk + 1) * width] = np.frombuffer(row.counts, dtype=np.int64)
        documents[k] = row.documents
    return LanguageModel(languages, counts, documents)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) per row, from the text alone.

    A null text and one without letters are "und" with score 0, as is every text
    if the model has seen no language. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [shared.value.predict(grams) for grams in gram_buckets(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
            "score": pa.array([score for _, score in found], pa.float64())})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double")


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
