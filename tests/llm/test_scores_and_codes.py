"""Infilled texts, vector codes and kernel quality scores on rows made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lcdesk.llm import infilling, kernel_quality, vector_codes

# ---------------------------------------------------------------- infilling


def test_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 8, 1_000).astype(np.uint8)
    for held in (symbols, symbols[:64], symbols[:0]):
        at = np.arange(len(held) + 1)
        matrix = infilling.WaveletMatrix(held, bits=3)
        for symbol in range(8):
            assert matrix.rank(symbol, at).tolist() == [int((held[:i] == symbol).sum()) for i in at]


def cut_plainly(doc_id, text):
    """What a document becomes, by splitting it with a regular expression."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_a_plain_version_and_can_be_restored(spark):
    r = random.Random(3)
    texts = [None, "", " ", "a", "<P", "has <M> inside", "<S", "\U0001f600é\n12", "word " * 300_000, "x" * 1_500_000]
    texts += ["".join(r.choices("ab C1.\n<>PSMé\U0001f600", k=r.randrange(40))) for _ in range(400)]
    rows = [(i, t, "kept out", 7) for i, t in enumerate(texts)] + [(3, "a", "", 0), (None, "no id", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, units int")
    moved = infilling.fill_in_middle(docs)
    got = moved.select("*", infilling.restored("output", "form").alias("back")).collect()
    assert sorted(map(repr, [tuple(g)[:-1] for g in got])) == sorted(repr((i, *cut_plainly(i, t))) for i, t, *_ in rows)
    text_of = {i: t or "" for i, t, *_ in rows}
    assert all(g["back"] == text_of[g["doc_id"]] for g in got)
    assert {g["form"] for g in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_infilled_texts(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ------------------------------------------------------------- vector codes


def compressed_plainly(x, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        codes = distance.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in set(codes[:, p].tolist()):
                books[p, e] = cut[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return books, codes, distance.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("spread", [0.02, 0.3, 40.0])
def test_codes_equal_those_of_a_plain_search(spark, spread):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((700, 8)) * spread).astype(np.float32)
    x[300:500] = x[300]  # a vector that many rows share
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "mine") for i, v in enumerate(x)]
    bad = [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [float("nan")] * 8, 1, ""), (-4, [None, *[1.0] * 7], 1, ""), (-5, [float("inf")] * 8, 1, ""), (-6, [1.0], 1, "")]
    table = spark.createDataFrame(bad + rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    codes, books = vector_codes.compress(table, parts=4, entries=20, rounds=2)
    got = {r["vec_id"]: r for r in vector_codes.with_label_error(codes).collect()}
    whole = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    expected, entry, error = compressed_plainly(whole, 4, 20, 2)
    assert (books == expected).all() and len(got) == len(rows)
    for i, _, label, _ in rows:
        assert got[i]["code"] == "".join(f"{e:02x}" for e in entry[i]) and got[i]["error"] == error[i]
        assert got[i]["label_error"] == sum(int(e) for r, e in zip(rows, error) if r[2] == label)
        assert ((vector_codes.decoded(got[i]["code"], books) - whole[i]) ** 2).sum() == error[i]


def test_cells_that_are_forgotten_are_learned_again(monkeypatch):
    monkeypatch.setattr(vector_codes, "REMEMBERED", 10)
    rng = np.random.default_rng(5)
    book, parts = rng.integers(-200, 200, (64, 4)), rng.integers(-250, 250, (900, 4))
    cells = vector_codes.Cells(book)
    for some in np.split(parts, 9):
        distance = ((some[:, None] - book) ** 2).sum(axis=2)
        entry, error = cells.nearest(some)
        assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None)], schema), parts=2)
    assert [tuple(r) for r in codes.collect()] == [(1, None, "0000", 0)] * 2 and books.shape == (2, 2, 2)
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 2)], schema))
    assert vector_codes.with_label_error(codes).count() == 0 and books is None


# ----------------------------------------------------------- quality scores


def made_up_documents(n):
    """Plain sentences, and among them shouted, repeated and symbol-ridden ones; all are made up."""
    r = random.Random(6)
    words = ["".join(r.choices("aeionrst", k=r.randint(2, 9))) for _ in range(500)]
    rows = []
    for i in range(n):
        said = r.choices(words, k=r.randint(30, 300))
        spoil = r.choice([None, None, None, "caps", "symbols", "again"])
        if spoil == "caps":
            said = [w.upper() + "!" for w in said]
        elif spoil == "symbols":
            said = [w + "###" for w in said]
        elif spoil == "again":
            said = said[:3] * (len(said) // 3)
        rows.append((i, " ".join(said), int(spoil is None)))
    return rows


def test_quality_is_learned_from_labels_and_holds_for_other_documents(spark):
    rows = made_up_documents(900)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").repartition(4)
    docs = docs.select("doc_id", kernel_quality.statistics("text").alias("statistics")).cache()
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 3] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = kernel_quality.fit(kernel_quality.labelled(docs, labels, "quality"))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", kernel_quality.score("statistics", model).alias("s")).collect()}
    assert all(0.0 <= s <= 1.0 for s in got.values())
    held_out = [(got[i] >= 0.5) == bool(good) for i, _, good in rows if i % 3 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_normal_equations_add_up_over_partitions(spark):
    rng = np.random.default_rng(7)
    x, y = rng.standard_normal((200, 3)), rng.integers(0, 2, 200)
    model = kernel_quality.KernelModel(np.zeros(3), np.ones(3), rng.standard_normal((3, 16)), rng.random(16), np.zeros(17), np.zeros(1), np.zeros(1))
    rows = spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "statistics array<double>, label int").repartition(7)
    z = model.features(x)
    assert np.allclose(kernel_quality.normal_equations(rows, model), z.T @ np.column_stack([z, y]))


def test_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(8)
    x = rng.standard_normal((30, 4))
    model = kernel_quality.KernelModel(np.zeros(4), np.ones(4), rng.standard_normal((4, 20_000)), rng.uniform(0, 2 * np.pi, 20_000), np.zeros(1), np.zeros(1), np.zeros(1))
    z = model.features(x)[:, :-1]
    assert np.allclose(z @ z.T, np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / 2), atol=0.05)


def test_quality_of_odd_documents_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "x" * 2_000_000, 0), (4, "\n \n", 0)], "doc_id long, text string, score int")
    docs = docs.select("doc_id", kernel_quality.statistics("text").alias("statistics"))
    rows = spark.createDataFrame(made_up_documents(60), "doc_id long, text string, label int")
    model = kernel_quality.fit(rows.select("doc_id", "label", kernel_quality.statistics("text").alias("statistics")))
    scores = [r["s"] for r in docs.select(kernel_quality.score("statistics", model).alias("s")).collect()]
    assert len(scores) == 5 and all(0.0 <= s <= 1.0 for s in scores)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert kernel_quality.fit(kernel_quality.labelled(docs, nothing, "quality")) is None
    assert docs.select(kernel_quality.score("statistics", None).alias("s")).where(F.col("s") == kernel_quality.UNKNOWN).count() == 5
    assert docs.limit(0).select(kernel_quality.score("statistics", model)).count() == 0
