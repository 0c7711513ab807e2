"""Corpus operators against plain versions, on small rows made up for the tests."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewake.llm import decontamination, fingerprints, language, line_duplicates, mixing, personal_data, toxicity
from pricewake.llm.tables import drawn_share

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"
#: Rows that every operator must take: nulls, empty and repeated rows, odd characters, a long text.
ODD = [(1, "Plain words here."), (1, "Plain words here."), (2, None), (3, ""), (None, "no id"), (4, "\n\n \t"), (5, "\U0001f642 é\x00"), (6, "word " * 30_000)]


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, None, "clash") for i, text in rows], DOCS)


def ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=str)


# Benchmark passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_contamination(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        width = min(10, len(words))
        for k in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[k:k + width]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(words) - width + 1):
                if own := windows.get(tuple(words[k:k + width])):
                    found |= own
                    hit |= set(range(k, k + width))
        out.append((doc_id, len(words), len(hit), len(found), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [8_000_000, 200])
def test_contamination_equals_comparing_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    vocabulary = ["an", "Ox", "é2", "to", "be", "it's"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 9, 10, 14, 30])))) for k in range(12)] + [(3, "an Ox"), (90, None)]
    docs = [(k, ", ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for k in range(60)]
    docs += [(100 + k, f"before {text} after") for k, (_, text) in enumerate(items) if text] + ODD
    got = decontamination.contamination_report(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got.collect()), key=str)
    assert rows == plain_contamination(docs, items)


def test_documents_without_passages_stay(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(10, f"x {passage.upper()} y"), (11, "one two three")] + ODD
    assert ids(decontamination.drop_contaminated(documents(spark, rows), items)) == sorted((i for i, _ in rows if i != 10), key=str)
    assert len(ids(decontamination.drop_contaminated(documents(spark, rows), items.limit(0)))) == len(rows)


# Languages and toxicity

def test_languages_are_learned(spark):
    rng = random.Random(4)
    words = {"aa": ["kala", "moto", "sana", "tiko"], "bb": ["schrum", "pfelz", "gnorsch", "zwolk"]}
    rows = [(k, " ".join(rng.choices(words[lang], k=8)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    model = language.train_language_model(spark.createDataFrame([*rows, (900, None, "aa"), (901, "kala", None)], "doc_id long, text string, lang string"))
    found = language.identify_languages(documents(spark, [(100, "moto kala"), (101, "PFELZ zwolk!"), (102, "12 34"), *ODD]), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert (by_id[100].lang_pred, by_id[101].lang_pred, by_id[102].lang_pred, by_id[2].lang_pred) == ("aa", "bb", "und", "und")
    assert len(found) == 3 + len(ODD) and all(0 <= r.score <= 1 for r in found)


def test_unlabelled_corpus_gives_und(spark):
    docs = documents(spark, ODD)
    model = language.train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_languages(docs, model).collect()} == {"und"}


def test_toxic_words_are_tagged_and_dropped(spark):
    """The slurs are invented words."""
    rng = random.Random(6)
    plain = [f"word{chr(97 + k)}" for k in range(20)]
    rows, labels = [], []
    for k in range(300):
        text = rng.choices(plain, k=30)
        if k % 3 == 0:
            text[rng.randrange(30)] = "zork" + rng.choice(["face", "head", "nose", "lips", "arms", "belly", "chin", "rib", "uvula", "mouth"])
        rows.append((k, " ".join(text) + "."))
        labels.append((k, int(k % 3 == 0)))
    docs = documents(spark, rows)
    model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    fresh = documents(spark, [(900, "worda wordb zorktoes wordc."), (901, "worda wordb wordc."), *ODD])
    found = {r.doc_id: r for r in toxicity.toxicity(fresh, model).collect()}
    assert found[900].score >= 0.5 > found[901].score
    assert [(s.start, s.end) for s in found[900].spans] == [(12, 20)]
    assert 900 not in ids(toxicity.drop_toxic(fresh, model)) and len(ids(toxicity.drop_toxic(fresh, model))) == 1 + len(ODD)


def test_words_common_in_clean_documents_of_other_tasks_are_not_toxic(spark):
    """The slur is an invented word. All toxic documents are in the first of ten partitions."""
    rows = [(k, f"people said zorkface here{k}." if k < 40 else f"people said hello here{k}.") for k in range(400)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(k, text, "en", None, None, None) for k, text in rows], 10), DOCS)
    # A small limit, so that each of the small files is read in a task of its own.
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        model = toxicity.train_toxicity(docs, spark.createDataFrame([(k, int(k < 40)) for k, _ in rows], "doc_id long, toxic int"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    found = toxicity.toxicity(documents(spark, [(900, "people said zorkface here5.")]), model).first()
    assert [(s.start, s.end) for s in found.spans] == [(12, 20)]


def test_no_labels_means_nothing_is_toxic(spark):
    docs = documents(spark, ODD)
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert len(ids(toxicity.drop_toxic(docs, model))) == len(ODD)


# Mixing

def test_no_source_strays_from_its_target_by_a_block():
    shares = mixing.whole_shares({"a": 5.0, "b": 2.9, "c": 0.001, None: 1.2}, 100)
    assert sum(shares.values()) == 100 and min(shares.values()) >= 1
    slots = {key: [] for key in shares}
    for key, block, slot in mixing.pfair_slots(shares, shares):
        assert block == len(slots[key])
        slots[key].append(slot)
    assert sorted(slot for own in slots.values() for slot in own) == list(range(100))
    for key, share in shares.items():
        for time in range(101):
            assert abs(sum(slot < time for slot in slots[key]) - share * time / 100) < 1


def test_every_row_gets_one_slot(spark):
    rows = [(k, "text " * 50, None, f"s{k % 3}" if k % 7 else None, None, "x") for k in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), block_chars=1000).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(200))
    owner = {}
    for r in mixed:
        assert owner.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)
    with pytest.raises(ValueError):
        mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"s0": 1.0})
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).collect() == []


def test_rounded_weights_do_not_add_up(spark):
    rows = [(k, "ten chars.", None, "b" if k % 3 else "a", None, None) for k in range(12_000)]
    weights = {"a": 1.0, "b": 2.0013}
    for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights, block_chars=10).collect():
        assert abs(r.block - weights[r.source] / 3.0013 * r.slot) < 1


def test_blocks_hold_the_same_number_of_characters(spark):
    rng = random.Random(4)
    rows = [(k, "x" * int(rng.lognormvariate(4, 1)), None, rng.choice(["a", "a", "a", "b", None]), None, None) for k in range(3000)]
    longest = max(len(row[1]) for row in rows)
    for partitions in (1, 5):
        volume = {}
        for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS).repartition(partitions), block_chars=2000).collect():
            volume.setdefault(r.source, {}).setdefault(r.block, []).append(len(r.text))
        assert sum(len(texts) for own in volume.values() for texts in own.values()) == len(rows)
        for own in volume.values():
            running = 0
            for block in range(max(own) + 1):
                assert 0 <= running - 2000 * block < longest
                running += sum(own.get(block, []))


# Personal data (all values are invented)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                     "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_forms_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["a@b.c", "a@b.c_d@e.f", "1.2.3.4", ".", "@", "+1 (555) 010-1234", "4111 1111 1111 1111", "-", " ", "é", "0", "12", "256.1.1.1", "+", "\U0001f642", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(800)] + ["a" * 30_000, "1" * 30_000, "a@" + "b." * 9000 + "c", "1 " * 20_000, None]
    docs = documents(spark, list(enumerate(texts)))
    for row in personal_data.personal_data(docs).collect():
        assert sorted(map(tuple, row.base)) == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_context_finds_other_identifiers(spark):
    rows = [(k, f"please write to user{k}@mail.example.com today") for k in range(40)] + [(50, "please write to agent-007x today"), (51, "room number 1234567 is free")]
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.more] for r in personal_data.personal_data(documents(spark, rows)).collect()}
    assert found[50] == [(16, 26, "id")] and found[51] == [] and found[1] == []


# Fingerprints

def test_fingerprints_ignore_the_order_of_paragraphs():
    exact, profile = fingerprints.fingerprints(pa.array(["a b\nc d e", "c d e\na b", "a b\nc d", "c d e", "a b", None]))
    prints = [fingerprints._format(*pair) for pair in zip(exact, profile)]
    assert prints[0] == prints[1] != prints[2]
    assert fingerprints.combine(prints[3], prints[4]) == prints[0]
    assert fingerprints.combine(prints[0], prints[4], subtract=True) == prints[3]


def test_likeness_of_very_repetitive_texts():
    texts = ["word " * 100_000, "word " * 50_000 + "other " * 50_000]
    exact, profile = fingerprints.fingerprints(pa.array(texts))
    near = fingerprints.likeness((exact[:1], profile[:1]), (exact[1:], profile[1:]))[0]
    assert abs(near - 2 * 0.5 / (1 + 2 * 0.25)) < 0.01


def test_edited_texts_use_the_next_document(spark):
    import hashlib

    rows = [(i, text) for i, text in ODD if i != 1] + [(8, "Some other words\nin two lines"), (7, "abc")]
    for partitions in (1, 4):
        got = {r.doc_id: r for r in fingerprints.fingerprint_report(documents(spark, rows), partitions).collect()}
        ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
        for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
            text, following = text or "", following or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            assert got[i].n_chars == len(text)
            assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= got[i].near_next <= 1 and (edited != text or got[i].near_edited == 1)


# Repeated lines

def test_repeated_lines_equal_comparing_all_lines(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(30)]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 14))) for _ in range(60)]
    texts = []
    for _ in range(40):
        own = [rng.choice(lines) for _ in range(rng.randint(0, 6))]
        texts.append("\n".join(line + " extra" if rng.random() < 0.4 else line.upper() for line in own))
    seen, want = [], {}
    for i, text in enumerate(texts):
        want[i] = []
        for k, line in enumerate(text.split("\n")):
            own = frozenset(line.lower().split())
            if own:
                if any(100 * len(own & other) >= 80 * len(own | other) for other in seen):
                    want[i].append(k)
                seen.append(own)
    got = {r.doc_id: r.repeated for r in line_duplicates.repeated_lines(documents(spark, list(enumerate(texts))).repartition(3)).collect()}
    assert got == want
    assert len(line_duplicates.repeated_lines(documents(spark, ODD)).collect()) == len(ODD)


def test_words_with_equal_short_hashes_differ(spark):
    # Made-up ids; the two of each pair have the same 32-bit hash.
    pairs = [("id1033119", "id1232433"), ("id1175178", "id1364897"), ("id1039671", "id1160498")]
    assert spark.createDataFrame(pairs, "a string, b string").filter(F.hash("a") == F.hash("b")).count() == 3
    rows = [(k, f"{a}\n{b}\nsee the page of {a}\nsee the page of {b}\n{a}") for k, (a, b) in enumerate(pairs)]
    assert [r.repeated for r in line_duplicates.repeated_lines(documents(spark, rows)).collect()] == [[4]] * 3


# Drawing rows to learn from

def test_a_tiny_share_of_many_rows_is_still_drawn(spark):
    assert spark.range(1000).filter(drawn_share("id", 1.0)).count() == 1000
    assert 0 < spark.range(20_000_000).filter(drawn_share("id", 3e-7)).count() < 30
