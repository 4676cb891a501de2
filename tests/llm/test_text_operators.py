"""Toxicity, quality, BPE and SimHash on small rows made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lcdesk.llm import bpe, common, quality, queries, simhash, toxicity

DOCS = "doc_id long, text string, score double, terms string, kept int, ids int"


def docs(spark, texts):
    """Documents with extra columns that are named like results."""
    return spark.createDataFrame([(i, t, 9.0, "x", 9, 9) for i, t in enumerate(texts)], DOCS)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_the_automaton_finds_what_edit_distance_finds():
    r = random.Random(1)
    terms = ["".join(r.choice("abc") for _ in range(n)) for n in (3, 4, 5, 6, 7, 8, 9, 10, 12)]
    trie = toxicity.Trie.of((t, False) for t in terms)
    matcher = toxicity.Matcher([(t, False) for t in terms])
    for _ in range(3000):
        word = "".join(r.choice("abc") for _ in range(r.randint(0, 13)))
        near = [d for t in terms if (d := edit_distance(t, word)) <= toxicity.allowed_edits(len(t), False)]
        hit = toxicity.nearest_term(trie, word)
        assert (hit and hit[1]) == (min(near) if near else None), word
        assert matcher.find(word) == hit, word


@pytest.fixture(scope="module")
def model():
    return toxicity.ToxicityModel({("numbskull", False): 0.98, ("vorb", True): 0.97}, [])


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("what a numbskull", True),
        ("what a numbskul, NUMBSKULL", True),
        ("you are vorblich today", True),
        ("they said numbskull in court", False),
        ('the word "numbskull" is old', False),
        ('you are a "numbskull"', True),
        ("a calm and friendly text", False),
        ("", False),
        (None, False),
        ("a" * 100_000, False),
    ],
)
def test_misspelled_terms_count_and_quotations_do_not(model, text, toxic):
    score, terms = toxicity.score_text(text, toxicity.Matcher(model.precision), model)
    assert 0 <= score <= 1 and (score >= 0.5) == toxic
    assert bool(terms) == ("numb" in (text or "").lower() or "vorb" in (text or ""))


def test_a_lexicon_is_learned_and_holds_on_unseen_documents(spark):
    r = random.Random(2)
    plain = ["".join(r.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]

    def text(toxic):
        words = r.choices(plain, k=40)
        if toxic:
            words[r.randrange(40)] = r.choice(["grobian", "flunkert", "zankolin", "zankorix"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    learned = toxicity.fit(spark.createDataFrame(rows[:600] + [(900, None, 1), (901, "", 0)], "doc_id long, text string, label int"))
    assert {"grobian", "flunkert"} <= {t for t, _ in learned.precision}
    held = spark.createDataFrame(rows[600:], "doc_id long, text string, label int")
    right = held.select("label", toxicity.score("text", learned)["score"].alias("s")).collect()
    assert sum((x["s"] >= 0.5) == (x["label"] == 1) for x in right) >= 198
    empty = toxicity.fit(held.limit(0))
    assert empty.precision == {} and held.select(toxicity.score("text", empty)["score"].alias("s")).where("s >= 0.5").count() == 0


def test_scores_ignore_other_columns_and_keep_repeated_rows(spark, model):
    rows = docs(spark, ["numbskull", "numbskull", None])
    assert [r[0] for r in rows.select(toxicity.score("text", model)["terms"]).collect()] == [["numbskull"], ["numbskull"], []]


def repeated_by_hand(words, n=8):
    runs = collections.Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    inside = {i + j for i in range(len(words) - n + 1) if runs[tuple(words[i : i + n])] > 1 for j in range(n)}
    return len(inside)


def test_repeated_words_equal_a_plain_count():
    r = random.Random(3)
    for _ in range(300):
        words = [r.choice([b"a", b"b"]) for _ in range(r.randint(0, 60))]
        assert quality.repeated_words(words) == repeated_by_hand(words)


def test_rule_counts():
    text = "a b|\n\na b|\n \t\nÄ\u00a0x #\n"
    counts = dict(zip(quality.COUNTS, quality.rule_statistics(text)[0]))
    assert counts == {"n_words": 6, "word_chars": 10, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 0}
    assert quality.rule_statistics(None)[0] == quality.rule_statistics("")[0] == [0] * 5


def test_the_forest_rejects_unusual_documents_and_keeps_ordinary_ones(spark):
    r = random.Random(4)

    def text(good):
        return " ".join(("".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 9)))) + ("" if good else "$$$") for _ in range(120))

    rows = [(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(600)]
    schema = "doc_id long, text string, label int"
    forest = quality.fit(spark.createDataFrame(rows[:400], schema))
    held = spark.createDataFrame([*rows[400:], (1000, None, 0), (1001, "", 0), (1002, "too short", 0)], schema)
    kept = held.select("label", quality.judge("text", forest)["kept"].alias("kept")).collect()
    bad = [x["kept"] for x in kept if x["label"] == 0]
    assert len(bad) == 43 and not any(bad)
    assert sum(x["kept"] for x in kept) >= 156  # of 160 good ones
    assert quality.fit(held.limit(0)) is None
    assert held.select(quality.judge("text", None)["kept"].alias("k")).where("k").count() == 200


def test_the_forest_learns_from_every_labelled_document(spark):
    """All rows are counted and calibrate, whatever their number; checked against plain counts."""
    r = random.Random(5)
    made = [(i, int(i % 10 > 0), [r.random() * (1.0 if i % 10 else 3.0) for _ in quality.FEATURES]) for i in range(20_000)]
    rows = spark.createDataFrame(made, "doc_id long, label int, features array<double>")
    counts = F.struct(*[F.lit(100 if c == "n_words" else 0).cast("long").alias(c) for c in quality.COUNTS], "features")
    docs = rows.select("doc_id", counts.alias("statistics"))
    forest = queries.quality_model(docs, rows.select("doc_id", F.col("label").alias("quality")))
    grown = {x[0] for x in rows.where("label = 1 and pmod(xxhash64(doc_id), 2) = 0").select("doc_id").collect()}
    assert forest.rows == len(grown) > 8_000
    rest = [x for x in made if x[0] not in grown]
    scores, good = forest.score(np.array([x[2] for x in rest])), np.array([x[1] for x in rest])
    rejected = scores > forest.threshold
    lost, caught = rejected[good == 1].mean(), rejected[good == 0].mean()
    assert lost <= 0.01 and caught > 0.8
    for t in np.arange(0, 1, 1e-3):
        assert (scores[good == 1] > t).mean() > 0.01 or (scores[good == 0] > t).mean() - (scores[good == 1] > t).mean() <= caught - lost + 1e-9


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder with the tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(tokenizer_file):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        ours = bpe.Codec(f.read())
    r = random.Random(5)
    letters = [*"abcS's'T 'RE\n\t\x1c\x1f\x85\xa0 İΣσßẞeéﬁ١²½Ⅷ漢字🙂\u200d\u0301\ufeff\x00", "<|endoftext|>", "<|startoftext|>", "'ll", "ΑΣ ", "the", "ing"]
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 30))) for _ in range(4000)] + ["the" * 700, "a" * 5000, "ß " * 900]
    for text, ids in zip(texts, ours.encode(texts)):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_encoding_a_column(spark, tokenizer_file):
    rows = docs(spark, ["Hello, world", None, "", "Hello, world"]).select("doc_id", bpe.encode_decode("text", tokenizer_file).alias("r")).orderBy("doc_id").collect()
    assert [r["r"]["decoded"] for r in rows] == ["hello</w> ,</w> world</w>", "", "", "hello</w> ,</w> world</w>"]
    assert [len(r["r"]["ids"]) for r in rows] == [12, 0, 0, 12]


def test_fingerprints_follow_the_definition():
    def by_hand(text):
        words = text.lower().split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("One two THREE four five", "one two", "x", "a b c " * 50):
        assert simhash.text_fingerprint(text) == by_hand(text)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def groups_by_hand(prints, distance=2):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("crowd", [2000, 3])
def test_near_duplicates_equal_all_pairs(spark, crowd):
    r = random.Random(6)
    prints = [0, 0]
    while len(prints) < 160:
        new = r.getrandbits(64) if r.random() < 0.3 else r.choice(prints)
        for _ in range(r.randint(0, 3)):
            new ^= 1 << r.randrange(64)
        prints.append(new)
    rows = spark.createDataFrame([(i, simhash.signed(p), "x") for i, p in enumerate(prints)], "doc_id long, fingerprint long, component_id string")
    got = {x["doc_id"]: x["component_id"] for x in simhash.near_duplicates(rows, 2, crowd).collect()}
    assert [got[i] for i in range(len(prints))] == groups_by_hand(prints)
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_thresholds_add_up_and_every_choice_of_partitions_is_complete():
    r = np.random.default_rng(7)
    for rows in (10**4, 10**10):
        chosen = simhash.choose_partitions(r.integers(0, 2**63, 500, dtype=np.uint64), rows, 2)
        assert len({b for p in chosen for b in p.bits}) == sum(len(p.bits) for p in chosen)
        for a in range(64):  # every pair of changed bits leaves some partition within its threshold
            assert all(any(len({a, b} & set(p.bits)) <= p.threshold for p in chosen) for b in range(64))


def test_labelled_sample_drops_null_labels_and_joins_repeated_ones(spark):
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, None), (2, 0)], "doc_id long, toxic int")
    got = common.labelled_sample(docs(spark, ["a", "b", "c"]), labels, "toxic", 100)
    assert sorted((r["doc_id"], r["label"]) for r in got.collect()) == [(0, 1), (2, 0)]
    assert got.where(F.lit(False)).count() == 0


def test_short_and_very_long_words_and_quotations_count(spark):
    """The words are made up for the test."""
    long_term, r = "q" * 70, random.Random(9)
    plain = ["".join(r.choices("aeionrst", k=r.randint(4, 8))) for _ in range(300)]
    rows = [(i, " ".join([*r.choices(plain, k=60), *([["zug", long_term][i % 2]] if i % 4 < 2 else [])]), int(i % 4 < 2)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert ("zug", False) in model.precision and any(t.startswith("q") and long_term.startswith(t) for t, _ in model.precision)
    matcher = toxicity.Matcher(model.precision, model.near_misses)
    said = " ".join(r.choices(plain, k=80))
    assert len(said) > 400
    own, quoted = f'"{said}" zug "{said}"', f'{said} "{said} zug {said}" {said}'
    assert toxicity.score_text(own, matcher, model)[0] >= 0.5 > toxicity.score_text(quoted, matcher, model)[0]
    assert toxicity.score_text("x" * 3_000_000, matcher, model)[0] == model.base
