"""The corpus pipeline and its stages on documents made up for the tests, odd ones among them."""

import os
import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _kept string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with ordinary, shouted and insulting documents and their labels, and the rows of the documents."""
    r = random.Random(2)
    words = ["".join(r.choices("aeionrst", k=r.randint(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(400):
        said = r.choices(words, k=r.randint(40, 120))
        if i % 8 == 0:
            said[10] = "grumblefink"
        if i % 8 == 1:
            said = [w.upper() + "###" for w in said]
        rows.append((i, " ".join(said), "en", f"src{i % 7}", 0, 9.0, "x"))
        labels.append((i, int(i % 8 != 1), int(i % 8 == 0)))
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def with_odd_rows(spark, rows):
    long = " ".join(f"w{i * 7919 % 100_003}" for i in range(200_000))
    odd = [(1_000, None, None, None), (1_001, "", "en", "src1"), (None, rows[2][1], "en", "src1"), (1_002, long, "de", "odd source")]
    return spark.createDataFrame(rows + [(*o, None, None, None) for o in odd] + [rows[3], rows[3]], SCHEMA)


def ids(df):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1) for r in df.collect())


def test_toxic_documents_go(spark, corpus):
    folder, rows = corpus
    got = P.drop_toxic(spark, with_odd_rows(spark, rows), folder)
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert ids(got) == sorted([-1, 3, 3, 1_000, 1_001, 1_002] + [i for i in range(400) if i % 8])


def test_low_quality_documents_go(spark, corpus):
    folder, rows = corpus
    got = ids(P.drop_low_quality(spark, with_odd_rows(spark, rows), folder))
    assert got.count(3) == 3 and -1 in got and 1_000 not in got and 1_001 not in got
    good, bad = [i for i in range(400) if i % 8 != 1], [i for i in range(400) if i % 8 == 1]
    assert len(set(good) & set(got)) >= 0.95 * len(good) and len(set(bad) & set(got)) <= 0.1 * len(bad)


def test_one_row_of_each_group_stays(spark, corpus):
    folder, rows = corpus
    two_texts = [(4, rows[5][1], *rows[5][2:]), (4, "a text of its own under an id that another text has too", *rows[5][2:])]
    docs = with_odd_rows(spark, rows).union(spark.createDataFrame(two_texts, SCHEMA))
    got = P.drop_near_duplicates(spark, docs, folder)
    texts = [r["text"] or "" for r in got.collect()]
    assert sorted(texts) == sorted({r["text"] or "" for r in docs.collect()}) and got.columns == docs.columns


def test_sources_are_mixed(spark, corpus):
    folder, rows = corpus
    # Without the long document, whose words are more than those of all others together.
    docs = with_odd_rows(spark, rows).where("doc_id is null or doc_id <> 1002")
    got = P.mix_sources(spark, docs, folder)
    assert got.columns == docs.columns and 0 < got.count() < docs.count()
    taken = ids(got)
    assert taken.count(3) in (0, 3)


def test_documents_are_encoded(spark, corpus):
    folder, rows = corpus
    got = {r["doc_id"]: r for r in P.encode(spark, with_odd_rows(spark, rows), folder).collect()}
    assert got[1_000]["n_tokens"] == got[1_001]["n_tokens"] == 0 and got[1_002]["n_tokens"] >= 200_000
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in got.values())


def test_stages_without_documents_or_labels(spark, corpus, scratch_dir):
    _, rows = corpus
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in P.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), scratch_dir).count() == 0
    for stage in (P.drop_toxic, P.drop_low_quality):
        assert stage(spark, spark.createDataFrame(rows[:20], SCHEMA), scratch_dir).count() == 20


def test_the_whole_run(spark, corpus):
    assert os.environ.get("TOKENIZER_DIR"), "set TOKENIZER_DIR to the folder of the tokenizer files"
    got = ids(P.run(spark, corpus[0]))
    assert got and not any(i % 8 == 0 for i in got) and len(got) == len(set(got))
