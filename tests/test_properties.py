"""Properties that hold for any input: row counts, balance law, due-date bound, partition independence."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans import stores as S
from lcdesk.schemas import DOC_DELETIONS, NEGOTIATION_ENTRIES
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows


def test_one_row_per_invoice_and_due_date_within_expiry(spark):
    root = f"{data_root()}/sf0.01"
    i = jobs.Inputs(spark, root)
    recon = jobs.reconciliation(i)
    n_inv = jobs.invoices(i).count()
    assert recon.count() == n_inv == recon.select("invoice_no").distinct().count()
    assert recon.where(F.col("due_date") > F.col("lc_expiry_date")).count() == 0
    assert recon.where(F.col("lc_missing") & F.col("due_date").isNotNull()).count() == 0


def test_balance_law(spark):
    bal = jobs.lc_balances(spark, f"{data_root()}/sf0.01")
    broken = bal.where(
        F.col("amount").isNotNull()
        & (F.col("opened_amount") != F.col("negotiated_amount") + F.col("outstanding_amount"))
    )
    assert broken.count() == 0
    assert bal.where(F.col("amount").isNull() & F.col("outstanding_amount").isNotNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    root = f"{data_root()}/odd"
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        a = spark_rows(jobs.invoice_reconciliation(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_rows(jobs.invoice_reconciliation(spark, root))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert_same(a, b, list(a[0].keys()), "partitioning")


def _brute_force_replay(entries, deletions):
    events = []
    for seq, billing, date, at in entries:
        events.append((billing, at, 0, seq, date if date is not None else at.date()))
    for seq, kind, key, at in deletions:
        if kind.upper() == "NEGOTIATION":
            events.append((key, at, 1, seq, None))
    state = {}
    for billing, at, kind, seq, date in sorted(events, key=lambda e: (e[1], e[2], e[3])):
        if kind == 0:
            state[billing] = date
        else:
            state.pop(billing, None)
    return state


def test_negotiation_replay_matches_brute_force(spark):
    rng = random.Random(21)
    base = dt.datetime(2024, 3, 1, 9)
    keys = ["B1", "B2", "B3", " B3", "B4"]
    entries = [
        (i, rng.choice(keys), rng.choice([None, dt.date(2024, 3, rng.randrange(1, 28))]), base + dt.timedelta(hours=rng.randrange(0, 12)))
        for i in range(60)
    ]
    deletions = [
        (i, rng.choice(["NEGOTIATION", "negotiation", "INVOICE"]), rng.choice(keys), base + dt.timedelta(hours=rng.randrange(0, 12)))
        for i in range(25)
    ]
    got = S.negotiation_store(
        spark.createDataFrame(entries, NEGOTIATION_ENTRIES), spark.createDataFrame(deletions, DOC_DELETIONS)
    )
    assert {r["billing_no"]: r["negotiation_date"] for r in got.collect()} == _brute_force_replay(entries, deletions)
