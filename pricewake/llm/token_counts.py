"""Exact token counts, huge documents included.

A document above ``CHUNK`` characters is encoded in overlapping chunks, so the
pieces and ids held at once stay small. Each chunk knows the character offsets
of its pieces. Two neighbouring chunks are spliced at an offset where both have
a border: the tokenizer's word pattern restarts afresh at every border, so from
there on both would cut the text alike. The last pieces of a chunk may be
different without the cut and never count. Where no common border is found,
the overlap is doubled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.encoder import PIECES, PieceEncoder, default_tokenizer, encoder_of, share_tokenizer
from pricewake.llm.tables import map_arrow, read_table

CHUNK, OVERLAP = 1 << 15, 1 << 8
TOKEN_LIMIT = 512
_BATCH_CHARS = 1 << 20


def count_long(encoder: PieceEncoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoded chunk by chunk."""
    if not encoder.splits or len(text) <= chunk:
        return len(encoder.encode([text])[0]) // encoder.id_bytes
    parts = encoder.parts(text)
    if len(parts) > 1:
        return sum(count_long(encoder, part, chunk, overlap) for part in parts)
    total, start = 0, 0
    while start < len(text):
        # ``start`` is a true border. This chunk runs on into the next one.
        width = overlap
        while True:
            end = min(len(text), start + chunk + width)
            pieces = PIECES.findall(text[start:end])
            borders = list(accumulate(map(len, pieces), initial=start))
            if end == len(text):
                keep, start = len(pieces), end
                break
            following = max(start, end - 2 * width)
            own = {border: n for n, border in enumerate(borders[:-2])}
            other = accumulate(map(len, PIECES.findall(text[following:end])), initial=following)
            common = [border for border in other if border > following and border in own]
            if common:
                keep, start = own[common[0]], common[0]
                break
            width *= 2
        total += len(encoder.encode_pieces([pieces[:keep]])[0]) // encoder.id_bytes
    return total


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) per row.

    ``tokenizer`` is the path of a tokenizers JSON file. A null text counts as
    empty: no bytes, no tokens. Other columns are ignored; repeated rows stay.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        texts = [text or "" for text in batch.column("text").to_pylist()]
        counts = [0] * len(texts)
        group: list[int] = []
        for i, size in enumerate(map(len, texts)):
            if size > CHUNK:
                counts[i] = count_long(encoder, texts[i])
            else:
                group.append(i)
            if i == len(texts) - 1 or len(group) * CHUNK > 16 * _BATCH_CHARS:
                for k, ids in zip(group, encoder.encode([texts[k] for k in group])):
                    counts[k] = len(ids) // encoder.id_bytes
                group = []
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": batch.column("n_bytes"),
            "n_tokens": pa.array(counts, pa.int64()),
            "over_limit": pa.array([n > limit for n in counts], pa.bool_()),
        })

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_arrow(rows, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table with the byte-level BPE of TOKENIZER_DIR."""
    return token_counts(read_table(spark, folder, "documents"), default_tokenizer())
