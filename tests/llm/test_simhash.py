"""SimHash groups against a plain comparison of all fingerprints; texts are made up."""

import random
import re

import numpy as np
import xxhash

from pricewake.llm import simhash
from pricewake.llm.simhash import link_tiles, run_simhash_groups, simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {}
    for (i, _), g in zip(prints, group):
        smallest[g] = min(smallest.get(g, i), i)
    return sorted((i, f"{value:016x}", smallest[g]) for (i, value), g in zip(prints, group))


def made_up_texts():
    rng = random.Random(3)
    texts = ["", None, " \n\t", "One", "one", "a b c", "A\tb c", "a b c d", "İx \U0001f642 é\x00", "w " * 70_000]
    for _ in range(15):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 30, 900]))]
        texts += [" ".join(base), "  ".join(base).upper(), " ".join(base[:-1] + ["changed"]), " ".join(base[2:])]
    return texts


def collected(frame):
    return sorted((r.doc_id, r.fingerprint, r.component_id) for r in frame.collect())


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(made_up_texts(), 5)) + [(5, "")]
    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in rows], SCHEMA)
    assert collected(simhash_groups(docs)) == plain_groups(rows)


def test_small_tiles_give_the_same_groups(spark, monkeypatch):
    """Tiles of three fingerprints, so that equal part counts are spread over several tiles."""
    for name in ("SMALLEST_TILE", "LARGEST_TILE"):
        monkeypatch.setattr(simhash, name, 3)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], SCHEMA)
    assert collected(simhash_groups(docs)) == plain_groups(rows)


def test_links_of_tiles_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 3)).astype(np.uint64)
    values = np.unique(rng.choice(centres, 1500) ^ np.bitwise_xor.reduce(flips, axis=1))

    def components(pairs):
        group = {v: v for v in values.tolist()}
        for a, b in pairs:
            if group[a] != group[b]:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
        members = {}
        for v, g in group.items():
            members.setdefault(g, set()).add(v)
        return sorted(map(sorted, members.values()))

    close = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4)
    expected = components((int(values[a]), int(values[b])) for a, b in close if a < b)
    left, right = values[::2], values[1::2]
    parts = [link_tiles(left, None), link_tiles(right, None), link_tiles(left, right)]
    assert components((int(a), int(b)) for part in parts for a, b in zip(*part)) == expected


def test_empty_table_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run_simhash_groups(spark, str(tmp_path)).collect() == []
    rows = simhash_groups(spark.createDataFrame([(None, "no id"), (None, "x y"), (4, "x y")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]
