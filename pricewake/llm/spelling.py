"""Spelling variants: words of a corpus that differ by a single character.

Comparing every word with every other is out of reach, so words meet in the
lists of an index of variable-length grams. Frequent pairs of characters are split into
longer grams, as far as a dictionary pruned by frequency has them, which keeps the
lists short. Every place of a word gets the longest gram that starts there.

One edit changes only the grams around it. Their number, worked out for each
word, bounds how many grams a variant must share with it; so a word and its variant
share one of their rarest grams, and only the lists of those are merged. An edit
also leaves a gram's place from the start or from the end as it is, so lists are kept per
gram, length of the word and place. Every pair found is then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.llm.tables import materialize

MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2
#: Grams have 2 to 4 characters. A longer limit would leave words of five characters
#: without a gram that surely survives an edit.
SHORTEST, LONGEST = 2, 4
#: A gram of three or four characters enters the dictionary if one word in this many has it.
DICTIONARY_SHARE = 5000
#: Marks for the two ends of a word, which no word contains.
START, END = "\x02", "\x03"

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``text``: doc_id and word, with A-Z in lower case.

    Other letters keep their case. Null texts have no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length("word") == F.length("word")
    return runs.select("doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())).alias("word"))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for word in batch.column("word").to_pylist():
            marked = START + word + END
            for size in range(SHORTEST, LONGEST + 1):
                counts.update(marked[at:at + size] for at in range(len(marked) - size + 1))
        if len(counts) > 1_000_000:
            yield pa.RecordBatch.from_pydict({"gram": list(counts), "n": list(counts.values())})
            counts.clear()
    if counts:
        yield pa.RecordBatch.from_pydict({"gram": list(counts), "n": list(counts.values())})


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams with the length of their lists: all pairs of characters, and frequent longer grams.

    Its size depends on the alphabet and on DICTIONARY_SHARE, not on the number of words.
    A dictionary with a gram also has all beginnings of it.
    """
    counts = words.select("word").mapInArrow(_count_grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= words.count() / DICTIONARY_SHARE
    table = counts.filter((F.length("gram") == SHORTEST) | frequent).toArrow().to_pydict()
    sizes = dict(zip(table["gram"], table["n"]))
    for gram, count in zip(table["gram"], table["n"]):
        if len(gram) > SHORTEST:
            sizes[gram[:-1]] -= count
    return sizes


def surviving_grams(word: str, sizes: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest grams of a word with their places; one edit cannot change them all.

    An edit of a character changes the grams that contain it. It may lengthen
    those that end right before it, unless they have the full length. If it changes k grams at
    most, k + 1 grams hold one that a variant has among its own rarest.
    """
    marked = START + word + END
    grams, changed = [], [0] * (len(marked) + 1)
    for at in range(len(marked) - SHORTEST + 1):
        end = at + SHORTEST
        while end < len(marked) and end - at < LONGEST and marked[at:end + 1] in sizes:
            end += 1
        grams.append((marked[at:end], at))
        for place in range(at, end + (end - at < LONGEST)):
            changed[place] += 1
    grams.sort(key=lambda gram: (sizes.get(gram[0], 0), gram))
    return grams[:max(changed[1:len(word) + 2]) + 1]


def _key(gram: str, length: int, place: int) -> int:
    """A number for a list of the index. Lists that share one only cost time."""
    return (crc32(gram.encode()) * 1_000_003 + length) * 1_009 + place


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words (a, n_a, b, n_b) that one inserted, deleted or replaced character separates.

    ``words`` has each word once, with its count n, and no word under four
    characters. Each pair comes once, its shorter or else smaller word first.
    """
    sizes = gram_dictionary(words)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, sought = [], []
            for word in batch.column("word").to_pylist():
                grams, length = surviving_grams(word, sizes), len(word)
                held.append([_key(gram, length, at) for gram, at in grams])
                sought.append(held[-1] + [_key(gram, length + 1, at + moved) for gram, at in grams for moved in (0, 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(held, pa.list_(pa.int64())), pa.array(sought, pa.list_(pa.int64()))],
                                             ["word", "n", "held", "sought"])

    index = materialize(words.select("word", "n").mapInArrow(each, "word string, n long, held array<long>, sought array<long>"), "spelling")
    left = index.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode("sought").alias("list"))
    right = index.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode("held").alias("list"))
    in_order = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    found = left.join(right, "list").filter(in_order & (F.levenshtein("a", "b", 1) == 1))
    return found.select("a", "n_a", "b", "n_b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        forms = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return forms


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Group the words of a corpus with the more frequent words they may be variants of.

    ``occurrences`` has a column ``word``; each row counts, repeated ones too, nulls
    do not. Words of at least 5 characters and 3 occurrences take part. Returns one row per word:
    form (its most frequent near word, the smallest of several, if at least twice as
    frequent; else null), root (the last word on the way from form to form), n,
    n_near (number of near words) and form_n (occurrences of form).
    """
    counted = occurrences.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counted.filter(F.col("n") >= MIN_COUNT), "spelling")
    pairs = materialize(near_words(words), "spelling")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")).alias("other")).unionAll(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("word")).alias("other")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    is_form = -F.col("best.less") >= MIN_RATIO * F.col("n")
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling")
    roots = _last_forms(known.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
