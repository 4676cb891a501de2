import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lcdesk.operators.graph import connected_components
from lcdesk.operators.keyed import latest_per_key, upsert
from lcdesk.operators.ranking import global_rank
from lcdesk.plans import registration as G
from lcdesk.plans import stores as S
from lcdesk.schemas import (
    COUNTERPARTIES,
    COUNTERPARTY_EDITS,
    DOC_DELETIONS,
    ERP_LCS,
    LC_ADVICES,
    NEGOTIATION_ENTRIES,
    PORT_REQUESTS,
    REGISTERED_LCS,
)

T = dt.datetime


def test_upsert_last_write_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([("k1", "old"), ("k2", "keep")], "k string, v string")
    batch = spark.createDataFrame([("k1", "first", 1), ("k1", "second", 2), ("k3", "new", 1)], "k string, v string, seq int")
    once = upsert(target, latest_per_key(batch, "k", ["seq"]).drop("seq"), "k")
    twice = upsert(once, latest_per_key(batch, "k", ["seq"]).drop("seq"), "k")
    expected = {("k1", "second"), ("k2", "keep"), ("k3", "new")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_negotiation_replay(spark):
    entries = spark.createDataFrame(
        [
            (1, "B1", dt.date(2024, 3, 1), T(2024, 3, 1, 9)),
            (2, "B1", dt.date(2024, 3, 2), T(2024, 3, 1, 9)),  # same time, later seq wins
            (3, "B2", None, T(2024, 3, 5, 23, 59)),  # no date: the day it was entered
            (4, "B3", dt.date(2024, 3, 1), T(2024, 3, 1, 9)),
            (5, "B4", dt.date(2024, 3, 1), T(2024, 3, 1, 9)),
            (6, "B4", dt.date(2024, 3, 9), T(2024, 3, 3, 9)),  # entered again after its deletion
            (7, " B5", dt.date(2024, 3, 1), T(2024, 3, 1, 9)),
        ],
        NEGOTIATION_ENTRIES,
    )
    deletions = spark.createDataFrame(
        [
            (1, "NEGOTIATION", "B3", T(2024, 3, 1, 9)),  # same time as the entry: comes after it
            (2, "negotiation", "B4", T(2024, 3, 2, 9)),
            (3, "INVOICE", "B1", T(2024, 3, 9)),
        ],
        DOC_DELETIONS,
    )
    got = {r["billing_no"]: r["negotiation_date"] for r in S.negotiation_store(entries, deletions).collect()}
    assert got == {"B1": dt.date(2024, 3, 2), "B2": dt.date(2024, 3, 5), "B4": dt.date(2024, 3, 9), " B5": dt.date(2024, 3, 1)}


def test_counterparty_replay(spark):
    base = spark.createDataFrame(
        [("1", "A", "C1", None, None, "rep", None), ("2", "B", "C2", None, None, "rep", None)], COUNTERPARTIES
    )
    edits = spark.createDataFrame(
        [
            (1, "1", "A  ", None, None, None, "rep2", None, T(2024, 1, 1)),
            (2, "3", "C", "C3", None, None, "rep", None, T(2024, 1, 1)),
            (3, "2", "B2", "C2", None, None, "rep", None, T(2024, 1, 2)),
            (4, "123-45", "D", None, None, None, "rep", None, T(2024, 1, 2)),
        ],
        COUNTERPARTY_EDITS,
    )
    deletions = spark.createDataFrame([(1, "COUNTERPARTY", "2", T(2024, 1, 2))], DOC_DELETIONS)
    got = {r["biz_no"]: r for r in S.counterparty_store(base, edits, deletions).collect()}
    assert set(got) == {"1", "3", "123-45"}
    assert got["1"]["name"] == "A  " and got["1"]["applicant_code"] is None


def test_port_checks(spark):
    req = spark.createDataFrame(
        [
            (1, "D1", "KRICN", "KRPU", None, None, None, None, T(2024, 1, 1)),
            (2, "D2", "KRICN", "KRPUS", "KRINC", None, None, None, T(2024, 1, 1)),
            (3, "D3", "KRICN", "KRPUS", "KRINC", "KRPUS", None, None, T(2024, 1, 1)),
            (4, "D4", "", "KRPUS", None, None, None, None, T(2024, 1, 1)),
        ],
        PORT_REQUESTS,
    )
    got = {r["request_seq"]: r for r in G.validate_ports(req).collect()}
    assert not got[1]["accepted"] and got[1]["reason"] == "FIRST_PAIR_INVALID"
    assert got[2]["accepted"] and got[2]["pol2_used"] is None and got[2]["reason"] is None
    assert got[3]["pol2_used"] == "KRINC" and got[3]["pod2_used"] == "KRPUS"
    assert not got[4]["accepted"]


def _erp(lc_no, at, amount="1,000"):
    return (lc_no, "KRW", amount, "", "A1", "Z030", "30", "CPT", "2024.01.01", "2024.02.01", "2024.03.01", "True", at)


def test_sync_adds_only_missing_lcs_that_the_erp_has(spark):
    erp = spark.createDataFrame([_erp("LC1", T(2024, 1, 1)), _erp("LC1", T(2024, 8, 1), "2,000"), _erp("LC2", T(2024, 8, 1))], ERP_LCS)
    target = G.registered_before(erp, "2024-07-01")
    advices = spark.createDataFrame(
        [tuple([f"D{i}", "", "", lc] + [""] * 4 + [None] * 4 + [""] * 4 + [None, "KRW", "", ""]) for i, lc in enumerate(["LC1", "LC2", "LC3"])],
        LC_ADVICES,
    )
    got = {r["lc_no"]: r["amount"] for r in G.sync_registered_lcs(target, advices, erp).collect()}
    assert got == {"LC1": Decimal("1000.00"), "LC2": Decimal("1000.00")}
    refreshed = {r["lc_no"]: r["amount"] for r in G.refresh_registered_lcs(target, advices, erp).collect()}
    assert refreshed == {"LC1": Decimal("2000.00"), "LC2": Decimal("1000.00")}
    assert spark.createDataFrame([], REGISTERED_LCS).columns == G.sync_registered_lcs(target, advices, erp).columns


def test_global_rank_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(f"K{rng.randrange(10**6):07d}-{i}", rng.choice([None, dt.date(2024, 1, rng.randrange(1, 28))])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, d date").repartition(5)
    order = [F.col("d").asc_nulls_last(), F.col("k")]
    got = {r["k"]: r["sort_rank"] for r in global_rank(df, order, partitions=4).collect()}
    want = {r["k"]: r["rn"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"C{i}", f"C{i + 1}") for i in range(15)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in {x for e in edges for x in e}:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in members.values() for n in g}
    got = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    assert {r["node"]: (r["group_id"], r["group_size"]) for r in got.collect()} == want


def test_spread_unmatched_keys_keep_left_join_results(spark):
    from lcdesk.operators.keyed import spread_unmatched

    left = spark.createDataFrame([("I1", "L1"), ("I2", None), ("I3", None), ("I4", "L9")], "inv string, lc string")
    right = spark.createDataFrame([("L1", 1), ("L9", 9)], "lc2 string, v int")
    j = left.join(right, spread_unmatched(left["lc"], left["inv"]) == right["lc2"], "left")
    assert {(r["inv"], r["v"]) for r in j.collect()} == {("I1", 1), ("I2", None), ("I3", None), ("I4", 9)}
