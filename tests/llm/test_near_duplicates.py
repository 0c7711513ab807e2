"""Near-duplicate groups against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pricewake.llm.components import connected_components
from pricewake.llm.near_duplicates import _band_keys, _thin_bands, find_links, keep_one_per_group, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts():
    """Invented word salads with exact copies, edited copies and a shared passage."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=20))
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(3, 120))
        texts += [" ".join(base), " ".join(base).upper(), passage + " " + " ".join(base)]
        for edits in (1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    return texts + ["", " \t\n", None, "one", "One", "one two", "x" * 50_000, "long " * 20_000]


def test_a_shingle_hash_of_zero_does_not_hide_a_link():
    shingles = np.sort(np.random.default_rng(3).integers(2**33, 2**64, 40, dtype=np.uint64))
    with_zero = np.concatenate((np.array([5], dtype=np.uint64), shingles))
    assert (_band_keys(shingles) == _band_keys(with_zero)).any()


def test_a_batch_passes_each_band_on_once():
    classes = np.array([70, 50, 70, 60, 40])
    keys = np.array([[1, 2], [1, 3], [1, 2], [4, 3], [5, 6]])
    bands, links = _thin_bands(classes, keys)
    assert bands.to_pylist() == [[2], [1, 3], [], [4], [5, 6]]
    assert links.to_pylist() == [[50], [], [], [50], []]


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == groups_by_all_pairs(rows)


def test_islands_in_parts_give_the_same_groups(spark, monkeypatch):
    from pricewake.llm import near_duplicates as module

    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], SCHEMA)
    monkeypatch.setattr(module, "PART_DOCUMENTS", 2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == groups_by_all_pairs(rows)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text), (1, text), (1, text), (2, "other words"), (4, ""), (5, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA).selectExpr("*", "1 AS label", "'x' AS class_id")
    kept = keep_one_per_group(docs)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, 5, None, None]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_links_connect_what_similar_pairs_connect(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**60, 60, dtype=np.uint64)
    sets = []
    for _ in range(80):
        drop = rng.integers(0, 14)
        own = np.concatenate((rng.permutation(base)[drop:], rng.integers(0, 2**60, drop, dtype=np.uint64)))
        sets.append(np.unique(own))

    def roots(links):
        root = list(range(len(sets)))
        for a, b in links:
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == one) for one in root}

    similar = [(a, b) for a in range(80) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert roots(find_links(sets)) == roots(similar)


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({labels[k] for k in range(41)}) == 1
    assert len({labels[k] for k in range(100, 120)}) == 1
    assert len(set(labels.values())) == 3
