"""Fast exact encoding of many texts with one tokenizer.

A byte-level BPE tokenizer first cuts a text into words and then encodes each
word on its own. Corpora repeat their words, so each distinct piece is encoded
once per worker process and looked up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession

# White space as the tokenizer's split pattern defines it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PUNCTUATION = "!-/:-@\\[-`{-~"
_WORD = "0-9A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u02af"
#: Every border between these pieces is also a border of the tokenizer's own
#: words: before a space that opens a word, around white space that does not,
#: and between a word and punctuation that follows it.
PIECES = re.compile(
    f" ?[{_WORD}]++(?![^{_SPACE}{_PUNCTUATION}])"
    f"| ?[{_PUNCTUATION}]++(?![^{_SPACE}])"
    f"| ?[^{_SPACE}]++"
    f"|[{_SPACE}]+(?![^{_SPACE}])"
    f"|[{_SPACE}]+"
)
#: Distinct pieces remembered per worker process (about 200 bytes each).
REMEMBERED_PIECES = 600_000


class PieceEncoder:
    """Encodes texts to little-endian unsigned ids, ``id_bytes`` wide each."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parsed = json.loads(definition)
        self.splits = _splits_at_pieces(parsed)
        self._added = [token["content"] for token in parsed.get("added_tokens") or []]
        self._added_pattern = re.compile("|".join(f"({re.escape(token)})" for token in sorted(self._added, key=len, reverse=True)) or "(?!)")
        self._known: dict[str, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return array("H" if self.id_bytes == 2 else "I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        if not self.splits:
            return [self.pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return self.encode_pieces([[p for part in self.parts(text) for p in self.pieces(part)] for text in texts])

    def parts(self, text: str) -> list[str]:
        """The text cut around the tokenizer's added tokens, which come as parts of their own."""
        if not any(token in text for token in self._added):
            return [text]
        return [part for part in self._added_pattern.split(text) if part]

    def pieces(self, part: str) -> list[str]:
        return [part] if part in self._added else PIECES.findall(part)

    def encode_pieces(self, pieces: list[list[str]]) -> list[bytes]:
        known = self._known
        new = list(set().union(*pieces).difference(known))
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = list(set().union(*pieces))
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            for piece, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = self.pack(encoding.ids)
        return [b"".join(map(known.__getitem__, own)) for own in pieces]


def _splits_at_pieces(definition: dict) -> bool:
    """Whether the tokenizer encodes the pieces of a text independently."""
    before = definition.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = definition.get("added_tokens") or []
    whole = not any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)
    return plain and whole and definition.get("normalizer") is None and definition.get("post_processor") is None


_encoders: dict[str, PieceEncoder] = {}


def encoder_of(definition: str) -> PieceEncoder:
    """The encoder of a tokenizer definition, kept for the life of the worker."""
    if definition not in _encoders:
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def default_tokenizer() -> str:
    """The 50,257-entry byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
