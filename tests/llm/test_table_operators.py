"""Shards, mixing, preferences, URL rules, revisits, neighbours and components on rows made up for the tests."""

import itertools
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lcdesk.llm import components, mixing, neighbours, preferences, revisits, shards, url_rules


def test_components_equal_a_plain_search(spark):
    r = random.Random(1)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (None, 3)]
    root = {x: x for e in edges[:-2] for x in e}
    for _ in range(200):
        for a, b in edges[:-2]:
            root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {x["node"]: x["root"] for x in got}
    assert len(got) == len(found)
    assert all(found.get(x, x) == y for x, y in root.items())


def least_capacity(sizes, k):
    ends = range(len(sizes) + 1)
    return min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cut, len(sizes)))) for cut in itertools.combinations_with_replacement(ends, k - 1))


def test_cuts_reach_the_least_capacity(spark):
    r = random.Random(2)
    for k in (2, 3):
        rows = [(r.getrandbits(64) - 2**63, r.randint(1, 50)) for _ in range(25)]
        # Neighbours that share their leading bits, so that blocks have to be split several times.
        rows += [(5 + (i << 9), r.randint(1, 400)) for i in range(15)]
        cut = shards.cuts(spark.createDataFrame(rows, "h long, size long"), k)
        rows.sort()
        loads = [sum(s for h, s in rows if sum(h > c for c in cut) == i) for i in range(k)]
        assert max(loads) == least_capacity([s for _, s in rows], k)


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(spark):
    texts = [None, "", "ä", "x" * 100_000, *["copy"] * 400, *[f"text {i} " * (i % 7) for i in range(300)]]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(7, "copy", "s", 1)]
    got = shards.assign(spark.createDataFrame(rows, "doc_id long, text string, shard string, size int"), 4).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[0]["size"] == by_id[1]["size"] == 1 and by_id[2]["size"] == 3
    assert len({r["shard"] for r in got if 4 <= r["doc_id"] < 404}) == 1
    for s in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots))) and slots
    assert shards.assign(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def mixed_tokens(spark, rows, weights, **more):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_epoch string")
    got = mixing.mix(df, {c: F.col(c) for c in ("lang", "source")}, weights, **more).collect()
    out = {}
    for r in got:
        out[(r["lang"], r["source"])] = out.get((r["lang"], r["source"]), 0) + len((r["text"] or "").split())
    return out, got


def test_a_shortage_goes_to_siblings_before_the_parent(spark):
    sizes = {("en", "a"): 1000, ("en", "b"): 100, ("de", "c"): 1000, ("de", "d"): 1000}
    rows, n = [], 0
    for (lang, source), size in sizes.items():
        for _ in range(size):
            rows.append((n, "w", lang, source, "x"))
            n += 1
    got, _ = mixed_tokens(spark, rows, {}, tokens=1200)
    # 600 for each language; b has only 100, so a takes the other 500 and German stays as it is.
    assert got == {("en", "a"): 500, ("en", "b"): 100, ("de", "c"): 300, ("de", "d"): 300}
    got, _ = mixed_tokens(spark, rows, {("en",): 3.0, ("de", "c"): 0.0}, tokens=2000)
    # English is due 1500 but has 1100; German takes the rest, and nothing from a source that weighs 0.
    assert got == {("en", "a"): 1000, ("en", "b"): 100, ("de", "d"): 900}


def test_epochs_repeat_whole_leaves_and_then_a_prefix(spark):
    rows = [(i, "one two", "en", "a", None) for i in range(100)]
    got, chosen = mixed_tokens(spark, rows, {}, tokens=500, epochs=4)
    assert got == {("en", "a"): 500}
    epochs = [sum(r["mix_epoch"] == e for r in chosen) for e in range(4)]
    assert epochs == [100, 100, 50, 0]
    again = mixed_tokens(spark, rows[::-1], {}, tokens=500, epochs=4)[1]
    assert sorted((r["doc_id"], r["mix_epoch"]) for r in again) == sorted((r["doc_id"], r["mix_epoch"]) for r in chosen)


def test_mixing_odd_rows(spark):
    rows = [(0, None, None, "a", None), (1, "", "en", None, None), (2, "x y", None, None, None), (2, "x y", None, None, None)]
    _, chosen = mixed_tokens(spark, rows, {}, share=1.0)
    assert len(chosen) == 4
    assert mixed_tokens(spark, [], {})[1] == []


def test_preference_pairs_share_one_prompt(spark):
    # Chat turns made up for the test.
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "well"), (1, "chosen", 2, "user", "so"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 1, "assistant", "bad"),
        (2, "chosen", None, None, None), (2, "rejected", None, None, None),
        (3, "chosen", 0, "assistant", "alone"), (4, "other", 0, "user", "x"), (None, "chosen", 0, "user", "x"),
        *[(5, side, t, "user", f"t{t}") for side in ("chosen", "rejected") for t in range(1200)], (5, "chosen", 1200, "assistant", "end"),
    ]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string").withColumn("prompt", F.lit(1))
    got = {(r["pair_id"], r["piece"]): r for r in preferences.format_preferences(df).collect()}
    one = got[1, 0]
    assert one["prompt"] == "<|user|>\nhi<|end|>\n"
    assert one["rejected"] == "<|assistant|>\nbad<|end|>\n"
    trained = [one["chosen"][s["start"] : s["end"]] for s in one["chosen_spans"]]
    assert trained == ["well<|end|>\n"] and one["chosen"].endswith("<|user|>\nso<|end|>\n")
    assert got[2, -1]["prompt"] == "<||>\n<|end|>\n" and got[2, -1]["chosen"] == got[2, -1]["rejected"] == ""
    assert got[3, 0]["prompt"] == "" and got[3, 0]["chosen_spans"]
    assert {k for k in got if k[0] == 5} == {(5, 0), (5, 1), (5, 2)} and not {k for k in got if k[0] in (4, None)}
    long = "".join(got[5, p]["prompt"] for p in range(3))
    assert long == "".join(f"<|user|>\nt{t}<|end|>\n" for t in range(1200))
    assert "".join(got[5, p]["chosen"] for p in range(3)) == "<|assistant|>\nend<|end|>\n"


def test_listed_rules_and_url_parts(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://x.org#/y": ("x.org", "", None, "allow"),
        "x.org/y": ("", "", None, "allow"),
        "a://b.org/c://d": ("b.org", "/c://d", "org/", "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, verdict string")
    none = url_rules.mine_rules(spark.createDataFrame([], "tokens array<string>, bad boolean"))
    got = [tuple(r)[1:5] for r in url_rules.judge(df, rules, none).orderBy("page_id").collect()]
    assert got == list(cases.values())


def test_mined_rules_are_frequent_confident_and_minimal(spark):
    rows = [(["a", "b", str(i)], True) for i in range(30)] + [(["a", "c"], False)] * 30 + [(["b", "d"], False)] * 30 + [(["e"], True)] * 25 + [(["f"], True)] * 5 + [(None, True), (["e"], None)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"), min_support=20)
    assert sorted((r["tokens"], r["support"]) for r in mined.collect()) == [(["a", "b"], 30), (["e"], 25)]
    labelled = spark.createDataFrame([(i, f"http://spam.net/buy/{i}", i < 40) for i in range(40)] + [(i, f"http://fine.net/read/{i}", False) for i in range(40, 80)], "page_id long, url string, bad boolean")
    learned = url_rules.mine_rules(labelled.select(url_rules.url_tokens("url").alias("tokens"), "bad"))
    pages = spark.createDataFrame([(1, "http://spam.net/buy/999"), (2, "http://fine.net/x"), (3, None)], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge(pages, [], learned).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow"}


def test_canonical_urls(spark):
    cases = {
        "HTTP://A.com:80": "http://a.com/",
        "https://a.com:443/X?b=2&a=1#top": "https://a.com/X?a=1&b=2",
        "https://a.com:80/?": "https://a.com:80/",
        " plain ": "plain",
        None: None,
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert [r[0] for r in df.select(revisits.canonical_url("url")).collect()] == list(cases.values())


def test_revisits_equal_a_plain_search(spark):
    r = random.Random(3)
    rows = []
    for i in range(600):
        url = "http://hot.net/" if r.random() < 0.6 else f"http://a{r.randrange(20)}.net"
        full = r.random() < 0.1
        headers = {"ETag": r.choice("xy"), "Content-Length": "5" if full else "0", "Age": str(i)} if r.random() < 0.8 else None
        rows.append((i, r.choice([url, url + "#f"]), datetime(2024, 1, 1 + r.randrange(20)), 200 if full else 304, headers))
    rows += [(600, None, datetime(2024, 1, 1), 304, None), (601, "http://hot.net/", None, 304, None), (602, "http://hot.net/", datetime(2024, 1, 1), 404, None)]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string, string>").withColumn("range", F.lit("x"))
    got = {x["record_id"]: x for x in revisits.resolve_revisits(df).collect()}
    assert len(got) == len(rows)

    def page(url):
        return url and url.split("#")[0].rstrip("/")

    for i, url, at, status, headers in rows:
        if status != 304:
            assert got[i]["resolution"] == ("full" if status == 200 else "other")
            continue
        before = [x for x in rows if x[3] == 200 and at and page(x[1]) == page(url) and (x[2], x[0]) < (at, i)]
        stored = max(before, key=lambda x: (x[2], x[0]), default=None)
        if not stored:
            assert got[i]["resolution"] == "missing" and got[i]["payload_record_id"] is None
        elif headers and stored[4]:
            same = headers["ETag"] == stored[4]["ETag"]
            assert got[i]["resolution"] == ("validated" if same else "changed")
            if same:
                assert got[i]["payload_record_id"] == stored[0] and got[i]["status"] == 200
                assert got[i]["headers"] == {"etag": headers["ETag"], "content-length": "5", "age": str(i)}
        else:
            assert got[i]["resolution"] == "unvalidated" and got[i]["payload_record_id"] == stored[0]


def assert_all_pairs(got, good):
    """Links and components in ``got`` equal those of a comparison of all ``good`` rows."""
    unit = np.array([q[1] for q in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & np.equal.outer([q[2] for q in good], [q[2] for q in good])
    np.fill_diagonal(links, False)
    assert [got[q[0]]["n_links"] for q in good] == links.sum(axis=1).tolist()
    root = np.arange(len(good))
    for _ in range(len(good)):
        root = np.minimum(root, np.where(links, root[None, :], len(good)).min(axis=1))
    assert [got[q[0]]["component_id"] for q in good] == [good[i][0] for i in root]


@pytest.mark.parametrize("tile", [256, 7])
def test_neighbours_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(neighbours, "TILE", tile)
    r = np.random.default_rng(4)
    centres = r.standard_normal((60, 16))
    x = np.concatenate([centres, centres[:20] + 0.02 * r.standard_normal((20, 16)), centres[:1] + 0.05 * r.standard_normal((40, 16))])
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(x)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, [0.0] * 16, 0), (203, None, 0), (204, [float("nan")] * 16, 0), (205, rows[0][1], None), (206, [None] * 16, 0), (207, [1.0], 0), (208, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("x"))
    got = {g["vec_id"]: g for g in neighbours.near_duplicates(df).collect()}
    assert len(got) == len(rows)
    assert_all_pairs(got, [q for q in rows if q[0] < 202])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(202, 209))
    assert neighbours.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [256, 7])
def test_tight_groups_with_links_between_them_are_one_component(spark, monkeypatch, tile):
    monkeypatch.setattr(neighbours, "TILE", tile)
    r = np.random.default_rng(5)
    turn = np.arccos(0.985)
    centres = np.zeros((3, 16))
    centres[0, 0], centres[1, :2], centres[2, 2] = 1, (np.cos(turn), np.sin(turn)), 1
    x = np.repeat(centres, 30, axis=0) + 0.002 * r.standard_normal((90, 16))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {g["vec_id"]: g for g in neighbours.near_duplicates(df).collect()}
    assert_all_pairs(got, rows)
    assert [i for i in got if got[i]["kept"]] == [0, 60]


def test_links_that_the_search_misses_are_found_by_comparing_all(spark):
    r = np.random.default_rng(6)
    x = r.standard_normal((40, 16))
    x = np.concatenate([x, x[:15] + 0.01 * r.standard_normal((15, 16))])
    rows = [(i, v.tolist(), i % 5 % 2) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    # No cosine reaches this floor, so the search itself finds nothing.
    got = {g["vec_id"]: g for g in neighbours.near_duplicates(df, floor=1.1, attempts=1).collect()}
    assert_all_pairs(got, rows)
    assert sum(g["n_links"] for g in got.values()) == 30


def test_audit_weighs_each_linked_vector_alike(spark, monkeypatch):
    r = np.random.default_rng(7)
    pairs = np.repeat(r.standard_normal((30, 16)), 2, axis=0)
    x = np.concatenate([np.repeat(r.standard_normal((1, 16)), 60, axis=0), pairs]) + 0.001 * r.standard_normal((120, 16))
    items = spark.createDataFrame([(i, 0, 1, v.tolist()) for i, v in enumerate(x)], "node long, label long, copies long, vector array<double>")
    hot = spark.createDataFrame([(i, 59) for i in range(60)], "node long, links long")
    assert neighbours.audit(items, hot, 0.98) == 0.5
    monkeypatch.setattr(neighbours, "AUDIT", 4)
    monkeypatch.setattr(neighbours, "AUDIT_MOST", 16)
    assert neighbours.audit(items, hot, 0.98) is None


def test_rare_links_are_found_without_comparing_all_vectors(spark, monkeypatch):
    """The sample is too small for its links to tell the recall, so another search for links does."""
    monkeypatch.setattr(neighbours, "AUDIT", 40)
    monkeypatch.setattr(neighbours, "AUDIT_MOST", 40)
    counts = []
    counted = neighbours.count_links
    monkeypatch.setattr(neighbours, "count_links", lambda *a: counts.append(1) or counted(*a))
    rng = np.random.default_rng(12)
    x = rng.standard_normal((3_000, 32))
    x[1] = x[0] + 0.01
    x[2_000] = x[1_500] * 3
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicates(rows).where("n_links > 0").collect()}
    assert got == {0: (1, 0), 1: (1, 0), 1_500: (1, 1_500), 2_000: (1, 1_500)}
    assert len(counts) == 1


def test_rules_of_any_length_and_of_the_least_support(spark):
    """Only all five tokens together tell the bad URLs, and the other combination has exactly the least support."""
    five = ["a", "b", "c", "d", "e"]
    rows = [(five, True)] * 127 + [([t for t in five if t != left], False) for left in five for _ in range(30)]
    rows += [(["x", "y", *map(str, range(40))], True)] * 20
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"), min_support=20)
    assert sorted((r["tokens"], r["support"]) for r in mined.collect()) == [(["0"], 20), (five, 127)]


@pytest.mark.parametrize("summed", [100_000, 50])
def test_a_long_document_does_not_end_its_leaf(spark, monkeypatch, summed):
    monkeypatch.setattr(mixing, "MOST_SUMMED", summed)
    docs = [(0, "w " * 600, "en", "a", ""), *[(i, "w " * 1, "en", "a", "") for i in range(1, 1_001)]]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, x string")
    sizes = {i: len(t.split()) for i, t, *_ in docs}
    taken = []
    for seed in range(6):
        got = mixing.mix(df, {"source": F.col("source")}, {}, tokens=500, seed=seed).collect()
        taken.append(sum(sizes[r["doc_id"]] for r in got))
    assert all(abs(t - 500) <= 300 for t in taken)


def test_a_response_is_handed_on_only_while_its_url_goes_on(spark, monkeypatch):
    """Every range gets one row at most, however many ranges there are."""
    written = []
    kept = revisits.saved
    monkeypatch.setattr(revisits, "saved", lambda df: written.append(kept(df)) or written[-1])
    rows = [(i, f"http://h/{i % 90:02d}", datetime(2024, 1, 1 + i % 28), 200, {}) for i in range(2_000)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string, string>")
        assert revisits.resolve_revisits(df).count() == 2_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    handed = next(df for df in written if "handed" in df.columns)
    assert 0 < handed.count() <= 64
