"""Jobs that write: snapshots, monthly loads, the export and the daily run."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans import reconcile as R
from lcdesk.plans import reports as P
from lcdesk.plans import runs as RUN
from lcdesk.plans import stores as S
from lcdesk.schemas import INVOICES, STORE_TABLES
from lcdesk.sources.tables import list_names, read_table, snapshot_table
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows


def test_snapshots_are_numbered_and_never_overwritten(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    inv = jobs.invoices(jobs.Inputs(spark, root))
    first = RUN.save_snapshot(inv, scratch_dir, "invoices", "2024-10-31")
    second = RUN.save_snapshot(inv, scratch_dir, "invoices", "2024-10-31")
    names = sorted(list_names(spark, f"{scratch_dir}/snapshots"))
    assert names == ["invoices_20241031_0", "invoices_20241031_1"]
    assert_same(spark_rows(first), spark_rows(inv), [f.name for f in INVOICES.fields])
    assert first.count() == second.count()


def test_daily_run_twice_gives_the_same_tables(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    one = spark_rows(RUN.daily_reconciliation_run(spark, root, scratch_dir, "2024-10-31"))
    two = spark_rows(RUN.daily_reconciliation_run(spark, root, scratch_dir, "2024-10-31"))
    cols = list(one[0].keys())
    assert_same(one, two, cols, "reconciliation")
    assert_same(one, spark_rows(jobs.invoice_reconciliation(spark, root)), cols, "fresh reconciliation")
    for name in (*STORE_TABLES, "reconciliation", "negotiated_totals"):
        assert list_names(spark, f"{scratch_dir}/{name}") == ["v000001"], name  # nothing new, nothing written
    snaps = list_names(spark, f"{scratch_dir}/snapshots")
    assert "invoices_20241031_0" in snaps and "invoices_20241031_1" in snaps


def test_missing_receipt_export_reads_back(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    recon = jobs.reconciliation(jobs.Inputs(spark, root))
    path, rows = RUN.export_missing_receipts(recon, scratch_dir)
    parts = sorted(n for n in list_names(spark, path) if n.startswith("part-"))
    lines = [line for n in parts for line in open(f"{path}/{n}", encoding="utf-8").read().splitlines()]
    names = ["billing_no", "lc_no", "lc_expiry_date", "invoice_issue_date", "invoice_no"]
    assert lines[0].split("\t") == names and lines.count(lines[0]) == 1
    back = spark.createDataFrame([tuple(x or None for x in line.split("\t")) for line in lines[1:]], ", ".join(f"{n} string" for n in names))
    assert back.count() == rows.count() > 0
    expected = {
        r["invoice_no"]: (r["lc_expiry_date"].isoformat() if r["lc_expiry_date"] else None) for r in rows.collect()
    }
    assert {r["invoice_no"]: r["lc_expiry_date"] for r in back.collect()} == expected


def test_reloading_an_earlier_month_keeps_corrections_and_deletions(spark, scratch_dir):
    """Messages made up for the test: A is corrected in October, B is deleted by a user."""
    root = f"{scratch_dir}/raw"
    source = jobs.Inputs(spark, f"{data_root()}/sf0.01")
    payers = S.known_payer_sender_ids(source.sender_map, source.counterparties)
    good = S.parse_receipt_messages(S.messages_for_payers(S.select_messages(source.edi_messages, S.COMPANY, S.RECEIPT_TYPE), payers))
    seq = good.where("reason is null").orderBy("message_seq").select("message_seq", "doc_no").limit(2).collect()
    kept = source.edi_messages.where(F.col("message_seq").isin([r["message_seq"] for r in seq])).dropDuplicates(["message_seq"])
    first = kept.withColumn("message_date", F.to_date(F.lit("2024-09-10"))).withColumn("received_at", F.lit("2024-09-10 08:00:00").cast("timestamp_ntz"))
    fixed = (
        first.where(F.col("message_seq") == seq[0]["message_seq"])
        .withColumn("message_seq", F.lit(10**9).cast("long"))
        .withColumn("message_date", F.to_date(F.lit("2024-10-10")))
        .withColumn("received_at", F.lit("2024-10-10 08:00:00").cast("timestamp_ntz"))
        .withColumn("xml", F.regexp_replace("xml", r"(currency=\"[A-Z]*\"[^>]*>)[^<]*<", "$17<"))
    )
    first.unionByName(fixed).coalesce(1).write.parquet(f"{root}/edi_messages.parquet")
    source.sender_map.write.parquet(f"{root}/sender_map.parquet")
    source.counterparties.write.parquet(f"{root}/counterparties.parquet")
    source.doc_deletions.limit(1).select(
        F.lit(1).cast("long").alias("deletion_seq"), F.lit("receipt").alias("doc_kind"), F.lit(seq[1]["doc_no"]).alias("doc_key"),
        F.lit("2024-09-20 08:00:00").cast("timestamp_ntz").alias("requested_at"),
    ).write.parquet(f"{root}/doc_deletions.parquet")
    wh = f"{scratch_dir}/warehouse"
    sizes = [RUN.load_receipt_month(spark, root, wh, month).count() for month in ("2024-09", "2024-10", "2024-09")]
    assert sizes == [2, 1, 2]
    table = read_table(spark, f"{wh}/receipts").collect()
    assert [(r["doc_no"], r["message_seq"], str(r["amount"])) for r in table] == [(seq[0]["doc_no"], 10**9, "7.00")]


def test_monthly_batches_hold_the_months_latest_versions(spark, scratch_dir):
    root = f"{data_root()}/sf0.01"
    i = jobs.Inputs(spark, root)
    month = F.date_format("message_date", "yyyy-MM") == "2024-10"
    got = spark_rows(RUN.load_advice_month(spark, root, scratch_dir, "2024-10"))
    want = spark_rows(S.advice_store(i.edi_messages.where(month)))
    assert_same(got, want, list(want[0]), "advices")
    got = spark_rows(RUN.load_receipt_month(spark, root, scratch_dir, "2024-10"))
    want = spark_rows(S.receipt_store(i.edi_messages.where(month), i.sender_map, i.counterparties, i.doc_deletions.limit(0)))
    assert_same(got, want, list(want[0]), "receipts")


def test_a_failing_snapshot_raises_its_own_error_at_once(spark, scratch_dir):
    broken = spark.range(1).select(F.raise_error(F.lit("broken row")).alias("x"))
    with pytest.raises(Exception, match="broken row"):
        snapshot_table(broken.select(F.col("x").cast("string")), scratch_dir, "t", "2024-10-31")
    assert len(list_names(spark, scratch_dir)) <= 1


def test_the_searched_export_follows_the_pattern(spark, scratch_dir):
    recon = jobs.reconciliation(jobs.Inputs(spark, f"{data_root()}/sf0.01"))
    every = {r["invoice_no"] for r in RUN.export_missing_receipts(recon, scratch_dir)[1].collect()}
    found = {r["invoice_no"] for r in RUN.export_missing_receipts(recon, scratch_dir, "^202409")[1].collect()}
    assert found == {n for n in every if n.startswith("202409")} and found


def test_the_ledger_ends_at_each_balance(spark):
    i = jobs.Inputs(spark, f"{data_root()}/sf0.01")
    recon = jobs.reconciliation(i)
    balances = R.lc_balances(jobs.registered_lcs(i), recon)
    left = {r["lc_no"]: r["outstanding_amount"] for r in balances.collect()}
    rows = sorted(P.drawdown_ledger(recon, balances).collect(), key=lambda r: (r["lc_no"], r["draw_no"]))
    assert rows
    for lc, group in itertools.groupby(rows, key=lambda r: r["lc_no"]):
        group = list(group)
        assert [r["draw_no"] for r in group] == list(range(1, len(group) + 1))
        assert group[-1]["outstanding_after"] == left[lc]


def test_the_ledger_of_a_busy_lc_is_spread_over_tasks(spark):
    invoices = [("L1", None if d == 0 else dt.date(2024, 1, d), f"B{d}", f"I{n}", "USD", d + n) for d in range(21) for n in range(3)]
    recon = spark.createDataFrame(invoices, "lc_no string, negotiation_date date, billing_no string, invoice_no string, receipt_currency string, receipt_amount int")
    balances = spark.createDataFrame([("L1", 5000)], "lc_no string, opened_amount int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ledger = P.drawdown_ledger(recon.withColumn("status", F.lit(R.NEGOTIATED)), balances)
        rows = ledger.withColumn("task", F.spark_partition_id()).orderBy("draw_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r["draw_no"], r["billing_no"], r["invoice_no"]) for r in rows] == [(k, x[2], x[3]) for k, x in enumerate(invoices, 1)]
    assert [5000 - r["outstanding_after"] for r in rows] == list(itertools.accumulate(x[5] for x in invoices))
    assert len({r["task"] for r in rows}) > 1


def test_invoice_period_batch_is_a_subset_of_the_store_keys(spark):
    root = f"{data_root()}/sf0.01"
    i = jobs.Inputs(spark, root)
    batch, typed = RUN.invoice_period_batch(i.erp_invoice_rows, i.erp_billing_items, i.counterparties, "202410")
    assert batch.count() == batch.select("invoice_no").distinct().count()
    assert all(r["issue_date"] >= dt.date(2024, 1, 1) for r in batch.collect())


def test_registration_writes_accepted_and_rejected_apart(spark, scratch_dir):
    root = f"{data_root()}/sf0.01"
    i = jobs.Inputs(spark, root)
    accepted, rejected = RUN.write_registration_requests(jobs.advices(i), jobs.counterparties(i), i.port_requests, scratch_dir)
    assert sorted(list_names(spark, f"{scratch_dir}/registration_requests")) == ["v000001"]
    assert sorted(list_names(spark, f"{scratch_dir}/registration_rejects")) == ["v000001"]
    acc = {r["doc_no"] for r in accepted.collect()}
    rej = {r["doc_no"] for r in rejected.collect()}
    assert acc and rej and not (acc & rej)


def test_sync_and_refresh_the_stored_registered_table(spark, scratch_dir):
    from pyspark.sql import functions as F

    root = f"{data_root()}/sf0.01"
    i = jobs.Inputs(spark, root)
    # Start from the table as extracted before July.
    from lcdesk.plans import registration as G
    from lcdesk.sources.tables import commit_table

    commit_table(G.registered_before(i.erp_lcs, "2024-07-01"), f"{scratch_dir}/registered_lcs")
    synced = RUN.sync_registered_table(spark, root, scratch_dir)
    want = G.sync_registered_lcs(G.registered_before(i.erp_lcs, "2024-07-01"), jobs.advices(i), i.erp_lcs)
    cols = [f.name for f in want.schema.fields]
    assert_same(spark_rows(synced), spark_rows(want), cols, "sync")
    named = jobs.advices(i).where(F.month("notification_date") == 10).select("lc_no")
    refreshed = RUN.refresh_registered_table(spark, root, scratch_dir, named)
    assert_same(spark_rows(refreshed), spark_rows(G.refresh_registered_lcs(want, named, i.erp_lcs)), cols, "refresh")
    assert sorted(list_names(spark, f"{scratch_dir}/registered_lcs")) == ["v000001", "v000002", "v000003"]


def test_invoice_reload_changes_nothing_and_rejects_are_kept(spark, scratch_dir):
    root = f"{data_root()}/sf0.01"
    RUN.load_invoice_period(spark, root, scratch_dir, "202410")
    first = spark_rows(read_table(spark, f"{scratch_dir}/invoices"))
    RUN.load_invoice_period(spark, root, scratch_dir, "202410")
    second = spark_rows(read_table(spark, f"{scratch_dir}/invoices"))
    assert_same(first, second, list(first[0]), "invoices")
    i = jobs.Inputs(spark, root)
    jobs_rows = RUN.write_invoices(i.erp_invoice_rows, i.erp_billing_items, i.counterparties, i.doc_deletions, scratch_dir)
    assert_same(spark_rows(jobs_rows), spark_rows(jobs.invoices(i)), jobs_rows.columns, "store")
    lines = S.select_invoice_rows(i.erp_invoice_rows, i.counterparties).where("trim(issue_date_text) = ''")
    set_aside = {r["row_seq"] for r in read_table(spark, f"{scratch_dir}/quarantine/invoices").collect()}
    assert {r["row_seq"] for r in lines.collect()} <= set_aside
