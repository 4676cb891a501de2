"""Physical plans of the core jobs: no cross products, one parse per document, pruned scans."""

import pytest
from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans import reconcile as R
from lcdesk.plans import stores as S
from lcdesk.schemas import INVOICES, STORE_TABLES
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Plan as for large inputs: no side is small enough to broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["invoice_reconciliation", "lc_balances", "duplicate_receipts", "invoice_export_total_check"])
def test_no_cross_products(spark, no_broadcast, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_each_receipt_is_parsed_once(spark, no_broadcast):
    i = jobs.Inputs(spark, f"{data_root()}/sf0.001")
    receipts = S.receipt_store(i.edi_messages, i.sender_map, i.counterparties, i.doc_deletions)
    plan = _plan(R.latest_receipts(receipts))
    assert plan.count("ArrowEvalPython") == 1


def test_rejected_messages_take_one_scan_of_the_inbox(spark, no_broadcast):
    plan = _plan(jobs.message_quarantine(spark, f"{data_root()}/sf0.001"))
    assert plan.count("ArrowEvalPython") == 1
    assert len([line for line in plan.splitlines() if "FileScan" in line and "xml:string" in line]) == 1


def test_the_beginning_of_an_anchored_search_reaches_the_scan(spark):
    found = jobs.reconciliation_search(spark, f"{data_root()}/sf0.001", "^202409.*1$")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(invoice_no,202409)" in plan


def test_reconciling_stored_tables_runs_no_python(spark, no_broadcast, scratch_dir):
    root = f"{data_root()}/sf0.001"
    i = jobs.Inputs(spark, root)
    paths = {}
    for name, df in (("inv", jobs.invoices(i)), ("rct", jobs.receipts(i)), ("lcs", jobs.registered_lcs(i)), ("neg", jobs.negotiations(i))):
        paths[name] = f"{scratch_dir}/{name}"
        df.write.parquet(paths[name])
    stored = {k: spark.read.parquet(v) for k, v in paths.items()}
    recon = R.reconcile(stored["inv"], stored["rct"], stored["lcs"], stored["neg"], "2024-10-31")
    plan = _plan(R.lc_balances(stored["lcs"], recon))
    assert "Python" not in plan and "BatchEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_inbox_counts_do_not_read_the_documents(spark):
    plan = _plan(jobs.inbox_state_summary(spark, f"{data_root()}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "xml" not in scan[scan.find("ReadSchema"):]


def test_an_lc_with_most_invoices_is_split_over_tasks(spark, scratch_dir):
    # Invoices made up for the test: four in five name one L/C.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    n = F.col("id").cast("string")
    made = {"invoice_no": n, "billing_no": n, "lc_no": F.when(F.col("id") % 5 > 0, F.lit("hot")).otherwise(n)}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INVOICES.fields]
    spark.range(20_000).select(*columns).write.parquet(f"{scratch_dir}/invoices")
    lcs = [F.when(F.lit(f.name == "lc_no"), F.when(F.col("id") == 1, "hot").otherwise(n)).cast(f.dataType).alias(f.name) for f in STORE_TABLES["registered_lcs"].fields]
    spark.range(2_000).select(*lcs).write.parquet(f"{scratch_dir}/lcs")
    receipts, negotiations = (spark.createDataFrame([], STORE_TABLES[t]) for t in ("receipts", "negotiations"))
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        recon = R.reconcile(
            spark.read.parquet(f"{scratch_dir}/invoices"), receipts, spark.read.parquet(f"{scratch_dir}/lcs"), negotiations, "2024-10-31", unique_keys=True
        )
        assert len(recon.collect()) == 20_000
        assert "skew=true" in _plan(recon)
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
