"""Spelling variants against a plain comparison of all words; words are made up."""

import random
import re
from collections import Counter

from pricewake.llm import spelling
from pricewake.llm.spelling import near_words, spelling_variants, surviving_grams, word_occurrences


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:])


def plain_variants(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    best = {word: min(others, key=lambda o: (-words[o], o), default=None) for word, others in near.items()}
    form = {word: b if b and words[b] >= 2 * words[word] else None for word, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {word: (form[word], root(word), words[word], len(near[word]), words.get(form[word])) for word in words}


def made_up_counts():
    """Words of few letters, so that many are near each other and their grams are frequent."""
    rng = random.Random(9)
    counts = {"aaaaa": 90, "aaaaaa": 40, "aaaaaaa": 15, "abcde": 2, "abcd": 50, "x" * 3000: 7, "x" * 3001: 3, "éèêëà": 9, "éèêëa": 3}
    for _ in range(500):
        counts["".join(rng.choices("abÉ", k=rng.randint(4, 9)))] = rng.choice([1, 3, 5, 10, 40])
    return counts


def as_dict(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_all_pairs(spark):
    counts = made_up_counts()
    rows = [(word, "clash") for word, n in counts.items() for _ in range(n)] + [(None, "clash")] * 9
    random.Random(1).shuffle(rows)
    assert as_dict(spelling_variants(spark.createDataFrame(rows, "word string, root string"))) == plain_variants(counts)


def test_pairs_do_not_depend_on_the_dictionary(spark, monkeypatch):
    words = [(word, n) for word, n in made_up_counts().items() if len(word) < 100]
    expected = {frozenset((a, b)) for a, _ in words for b, _ in words if one_edit_apart(a, b)}
    for share in (1, 50, 10**9):
        monkeypatch.setattr(spelling, "DICTIONARY_SHARE", share)
        found = [frozenset((r.a, r.b)) for r in near_words(spark.createDataFrame(words, "word string, n long")).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_an_edit_leaves_a_gram_to_every_word():
    every = {"abcde"[a:b]: 1 for a in range(5) for b in range(a + 2, 6)} | {"\x02abc": 1, "\x02ab": 1, "de\x03": 1, "cde\x03": 1}
    assert len(surviving_grams("abcde", every)) < len("abcde") + 1


def test_words_of_texts(spark):
    texts = [(1, "Don't STOP, Éclair×2 naïve_Straße"), (1, None), (None, "x"), (2, ""), (3, "İ 123")]
    rows = word_occurrences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    plain = [(i, re.sub("[A-Z]+", lambda m: m[0].lower(), word)) for i, text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert Counter((r.doc_id, r.word) for r in rows) == Counter(plain)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("short",)], "word string")).collect() == []
