"""Tables brought up to date from what changed equal tables built in full."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans import runs as RUN
from lcdesk.schemas import COUNTERPARTIES, DOC_DELETIONS, ERP_LCS, NEGOTIATION_ENTRIES, STORE_TABLES
from lcdesk.sources.tables import current_version, read_table
from lcdesk.streaming import sources
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows
from tests.test_streaming import _split_copy

LOGGED = ["edi_messages", "erp_invoice_rows", "erp_billing_items", "erp_lcs", "negotiation_entries", "doc_deletions", "counterparty_edits"]
TABLES = [*STORE_TABLES, "reconciliation", "negotiated_totals", "lc_balances"]


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def assert_equal_tables(spark, one, other):
    for name in TABLES:
        a, b = (read_table(spark, f"{folder}/{name}") for folder in (one, other))
        assert set(a.columns) == set(b.columns)
        assert_same(spark_rows(a), spark_rows(b), a.columns, name)


def test_late_corrected_and_deleted_documents(spark, scratch_dir, small_files):
    """The inputs arrive in three parts in any order, then come corrections that are made up for the test."""
    staged, live, kept = f"{scratch_dir}/staged", f"{scratch_dir}/live", f"{scratch_dir}/kept"
    _split_copy(f"{data_root()}/sf0.001", staged, LOGGED, parts=3, seed=4)
    for name in ("counterparties", "sender_map"):
        os.makedirs(f"{live}/{name}.parquet")
        shutil.copy(f"{data_root()}/sf0.001/{name}.parquet", f"{live}/{name}.parquet/part.parquet")
    for part in range(3):
        for name in LOGGED:
            os.makedirs(f"{live}/{name}.parquet", exist_ok=True)
            if os.path.exists(f"{staged}/{name}.parquet/part-{part:03d}.parquet"):
                shutil.copy(f"{staged}/{name}.parquet/part-{part:03d}.parquet", f"{live}/{name}.parquet/part-{part:03d}.parquet")
        RUN.daily_reconciliation_run(spark, live, kept, "2024-10-31")
    RUN.daily_reconciliation_run(spark, live, f"{scratch_dir}/once", "2024-10-31")
    assert_equal_tables(spark, kept, f"{scratch_dir}/once")

    recon = read_table(spark, f"{kept}/reconciliation")
    done = recon.where("status = 'NEGOTIATED' and receipt_amount > 0 and not lc_missing").orderBy("invoice_no").limit(3).collect()
    open_one = recon.where("status <> 'NEGOTIATED' and billing_no is not null and not lc_missing").orderBy("invoice_no").first()
    late = "cast('2025-06-01 10:00:00' as timestamp_ntz)"
    receipt = read_table(spark, f"{kept}/receipts").where(F.col("invoice_no") == done[1]["invoice_no"]).orderBy(F.desc("doc_no")).first()["doc_no"]

    def arrive(name, schema, rows):
        sql = " union all ".join(f"select {r}" for r in rows)
        spark.sql(sql).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.mode("append").parquet(f"{live}/{name}.parquet")

    arrive("doc_deletions", DOC_DELETIONS, [
        f"900001 deletion_seq, 'INVOICE' doc_kind, '{done[0]['invoice_no']}' doc_key, {late} requested_at",
        f"900002, 'receipt', '{receipt}', {late}",
        f"900003, 'NEGOTIATION', '{done[2]['billing_no']}', {late}",
    ])
    arrive("negotiation_entries", NEGOTIATION_ENTRIES, [f"900001 entry_seq, '{open_one['billing_no']}' billing_no, date'2025-05-30' negotiation_date, {late} entered_at"])
    others = ", ".join(f"'' {f.name}" for f in ERP_LCS.fields[4:-2] if not f.name.endswith("date_text"))
    arrive("erp_lcs", ERP_LCS, [
        f"'{open_one['lc_no']}' lc_no, 'KRW' currency, '1,000' amount_text, '' balance_text, {others}, '2024.01.02' open_date_text, '2024.12.01' delivery_date_text, "
        f"'2026.12.31' expiry_date_text, 'True' partial_checked, {late} extracted_at"
    ])
    before = set(current_version(spark, f"{kept}/reconciliation").files(spark))
    RUN.daily_reconciliation_run(spark, live, kept, "2024-10-31")
    after = set(current_version(spark, f"{kept}/reconciliation").files(spark))
    assert before & after and before - after  # some files were written anew, others were left alone
    RUN.daily_reconciliation_run(spark, live, f"{scratch_dir}/again", "2024-10-31")
    assert_equal_tables(spark, kept, f"{scratch_dir}/again")
    now = {r["invoice_no"]: r for r in read_table(spark, f"{kept}/reconciliation").collect()}
    assert done[0]["invoice_no"] not in now and now[done[2]["invoice_no"]]["status"] != "NEGOTIATED"
    assert now[open_one["invoice_no"]]["status"] == "NEGOTIATED" and str(now[open_one["invoice_no"]]["lc_expiry_date"]) == "2026-12-31"

    # Another report date, and a buyer added to the master data, which every table may depend on.
    spark.sql("select 'made-up' biz_no, 'x' name, 'A' applicant_code, '' payment_code, '' incoterms, '' sales_rep, '' sales_rep_id").select(
        *[F.col(f.name) for f in COUNTERPARTIES.fields]).coalesce(1).write.mode("append").parquet(f"{live}/counterparties.parquet")
    RUN.daily_reconciliation_run(spark, live, kept, "2025-03-31")
    want = spark_rows(jobs.invoice_reconciliation(spark, live, "2025-03-31"))
    assert_same(spark_rows(read_table(spark, f"{kept}/reconciliation")), want, list(want[0]), "another date")


def test_a_compacted_log_has_the_same_rows_in_fewer_folders(spark, scratch_dir):
    path, schema = f"{scratch_dir}/log", spark.range(1).schema
    for n in range(6):
        sources.append_batch(spark.range(n * 10, n * 10 + 10), path, n)
    running = sources.read_log(spark, path, schema)
    assert not sources.compact_log(spark, path, schema, least=7)
    os.makedirs(f"{path}/_w-stopped")  # what a compaction that stopped half-way leaves
    assert sources.compact_log(spark, path, schema, least=5)
    sources.append_batch(spark.range(60, 70), path, 6)
    assert sorted(r[0] for r in running.collect()) == list(range(60))
    now = sources.read_log(spark, path, schema)
    assert sorted(r[0] for r in now.collect()) == list(range(70)) and len(now.inputFiles()) < 7 + len(running.inputFiles())
    assert len({f.rsplit("/", 2)[1] for f in now.inputFiles()}) == 2
    assert sources.last_batch(spark, path) == 6
    assert sorted(r[0] for r in sources.read_log(spark, path, schema, after=4).collect()) == list(range(50, 70))
