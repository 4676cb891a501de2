"""Jobs that write: monthly loads, snapshots, the missing-receipt export and the daily run.

Every written table is committed as a new version (see
:mod:`lcdesk.sources.tables`), so a rerun, or a rerun after a stop at any
point, leaves each table's current version equal to that of one clean run.
Later steps read the committed versions back, which cuts the lineage: a lost
executor never forces a recomputation from the raw messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcdesk.functions.columns import month_bounds, regex_match
from lcdesk.operators.keyed import apply_deletions, latest_per_key
from lcdesk.plans import reconcile as R
from lcdesk.plans import registration as G
from lcdesk.plans import stores as S
from lcdesk.plans.views import missing_receipts
from lcdesk.schemas import (
    INVOICES,
    LC_ADVICES,
    RAW_TABLES,
    RECEIPTS,
    RECONCILIATION_SOURCES,
    REGISTERED_LCS,
    STORE_KEYS,
    column_names,
)
from lcdesk.sources.tables import (
    commit_table,
    export_tsv,
    input_states,
    merge_table,
    read_input,
    read_table,
    snapshot_table,
    written,
)
from lcdesk.sources.xml_documents import spread_for_parsing
from lcdesk.streaming.documents import (
    LOGGED_INPUTS,
    PARSED_ADVICES,
    PARSED_RECEIPTS,
    compact_logs,
    ingest,
    intake_folder,
    invoice_rejects,
    log,
    payer_receipts,
)
from lcdesk.streaming.sources import state_generation
from lcdesk.streaming.upkeep import coverage, refresh_reconciliation, refresh_store, refresh_totals


def _month(month: str) -> tuple[int, int]:
    year, mon = month.split("-")
    return int(year), int(mon)


# -------------------------------------------------------------- stored tables

def write_advices(messages: DataFrame, warehouse: str, notes: dict | None = None) -> DataFrame:
    """Parse the advices once; commit the rejected messages and the advice table; return the table."""
    parsed = S.parse_advice_messages(S.advice_messages(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    commit_table(S.rejected_messages(parsed), f"{warehouse}/quarantine/advices")
    out = written(S.advices_from_parsed(parsed, versions=True), f"{warehouse}/lc_advices", "doc_no", notes)
    parsed.unpersist()
    return out.select(*column_names(LC_ADVICES))


def write_receipts(
    messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame, deletions: DataFrame, warehouse: str, notes: dict | None = None
) -> DataFrame:
    """Parse known payers' receipts once; commit the rejected ones and the receipt table; return the table."""
    parsed = S.parse_receipt_messages(S.receipt_messages(messages, sender_map, counterparties)).persist(StorageLevel.MEMORY_AND_DISK)
    commit_table(S.rejected_messages(parsed), f"{warehouse}/quarantine/receipts")
    out = written(S.receipts_from_parsed(parsed, deletions, versions=True), f"{warehouse}/receipts", "doc_no", notes)
    parsed.unpersist()
    return out.select(*column_names(RECEIPTS))


def write_invoices(
    rows: DataFrame, billing_items: DataFrame, counterparties: DataFrame, deletions: DataFrame, warehouse: str, notes: dict | None = None
) -> DataFrame:
    """Commit the rejected export lines and the invoice table; return the table."""
    lines = S.type_invoice_rows(S.select_invoice_rows(rows, counterparties))
    commit_table(lines.where(~F.col("accepted")).drop("accepted"), f"{warehouse}/quarantine/invoices")
    out = written(S.invoice_store(rows, billing_items, counterparties, deletions, versions=True), f"{warehouse}/invoices", "invoice_no", notes)
    return out.select(*column_names(INVOICES))


# -------------------------------------------------------------- monthly loads

def advice_month_batch(messages: DataFrame, month: str, company: str = S.COMPANY) -> tuple[DataFrame, DataFrame]:
    """(batch, parsed) for one month's advice messages; the batch has one row per doc_no."""
    lo, hi = month_bounds(*_month(month))
    parsed = S.parse_advice_messages(spread_for_parsing(S.select_messages(messages, company, S.ADVICE_TYPE, lo, hi)))
    return S.advices_from_parsed(parsed, versions=True), parsed


def receipt_month_batch(
    messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame, month: str, company: str = S.COMPANY
) -> tuple[DataFrame, DataFrame]:
    """(batch, parsed) for one month's receipts of known payers; deletions are not applied."""
    lo, hi = month_bounds(*_month(month))
    sel = S.messages_for_payers(
        spread_for_parsing(S.select_messages(messages, company, S.RECEIPT_TYPE, lo, hi)),
        S.known_payer_sender_ids(sender_map, counterparties),
    )
    parsed = S.parse_receipt_messages(sel)
    return S.accepted_versions(parsed, column_names(RECEIPTS)), parsed


def invoice_period_batch(
    rows: DataFrame, billing_items: DataFrame, counterparties: DataFrame, period: str, sales_org: str = S.SALES_ORG
) -> tuple[DataFrame, DataFrame]:
    """(batch, typed lines) for one export period; rejected lines have ``accepted`` false."""
    typed = S.type_invoice_rows(S.select_invoice_rows(rows, counterparties, period, sales_org))
    return S.invoice_batch(typed, billing_items), typed


def upsert_into_table(batch: DataFrame, table_path: str, key: str, version: list[str], deletions: DataFrame | None = None, kind: str = "") -> str:
    """Upsert a batch into the current version of a table and commit the result as the next version.

    Of two rows with the same key the one with the greater ``version`` columns
    stays, whichever was loaded first, so loading an earlier month again undoes no
    correction. Deletion requests of ``kind`` are then applied to the whole table. Only files that hold a
    document of the batch or a deleted one are written anew.
    """

    def touched(rows: DataFrame) -> DataFrame:
        hit = rows.join(batch.select(key), key, "left_semi").select("__file")
        if deletions is None:
            return hit
        return hit.unionByName(apply_deletions(rows, key, version[0], deletions, kind, "left_semi").select("__file"))

    def merge(old: DataFrame | None) -> DataFrame:
        both = batch if old is None else old.unionByName(batch, allowMissingColumns=True)
        merged = latest_per_key(both, key, version).select(*batch.columns)
        return merged if deletions is None else apply_deletions(merged, key, version[0], deletions, kind)

    return merge_table(batch.sparkSession, table_path, key, touched, merge)


def load_advice_month(spark: SparkSession, root: str, warehouse: str, month: str, company: str = S.COMPANY) -> DataFrame:
    """Monthly advice load: parse the month, set rejects aside, upsert into the advice table; returns the batch."""
    batch, parsed = advice_month_batch(read_input(spark, root, "edi_messages"), month, company)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    commit_table(S.rejected_messages(parsed), f"{warehouse}/quarantine/advices_{month}")
    batch = written(batch, f"{warehouse}/batches/advices_{month}")
    parsed.unpersist()
    upsert_into_table(batch, f"{warehouse}/lc_advices", "doc_no", S.MESSAGE_VERSION)
    return batch.select(*column_names(LC_ADVICES))


def load_receipt_month(spark: SparkSession, root: str, warehouse: str, month: str, company: str = S.COMPANY) -> DataFrame:
    """Monthly receipt load: known payers only, rejects set aside, upsert into the receipt table; returns the batch."""
    i = {n: read_input(spark, root, n) for n in ("edi_messages", "sender_map", "counterparties", "doc_deletions")}
    batch, parsed = receipt_month_batch(i["edi_messages"], i["sender_map"], i["counterparties"], month, company)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    commit_table(S.rejected_messages(parsed), f"{warehouse}/quarantine/receipts_{month}")
    batch = written(batch, f"{warehouse}/batches/receipts_{month}")
    parsed.unpersist()
    upsert_into_table(batch, f"{warehouse}/receipts", "doc_no", S.MESSAGE_VERSION, i["doc_deletions"], "RECEIPT")
    return batch.select(*column_names(RECEIPTS))


def load_invoice_period(
    spark: SparkSession, root: str, warehouse: str, period: str, sales_org: str = S.SALES_ORG
) -> DataFrame:
    """Monthly invoice load: the period's detail lines of known payers, upserted into the invoice table; returns the batch."""
    i = {n: read_input(spark, root, n) for n in ("erp_invoice_rows", "erp_billing_items", "counterparties", "doc_deletions")}
    batch, typed = invoice_period_batch(i["erp_invoice_rows"], i["erp_billing_items"], i["counterparties"], period, sales_org)
    commit_table(typed.where(~F.col("accepted")).drop("accepted"), f"{warehouse}/quarantine/invoices_{period}")
    batch = written(batch, f"{warehouse}/batches/invoices_{period}")
    upsert_into_table(batch, f"{warehouse}/invoices", "invoice_no", S.EXPORT_VERSION, i["doc_deletions"], "INVOICE")
    return batch.select(*column_names(INVOICES))


# ------------------------------------------------ registration and L/C upkeep

def write_registration_requests(
    advices: DataFrame, counterparties: DataFrame, requests: DataFrame, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Commit the accepted registration records and, apart, the rejected requests; return both as written."""
    accepted, rejected = G.registration_requests(advices, counterparties, requests)
    spark = advices.sparkSession
    commit_table(accepted, f"{warehouse}/registration_requests")
    commit_table(rejected, f"{warehouse}/registration_rejects")
    return read_table(spark, f"{warehouse}/registration_requests"), read_table(spark, f"{warehouse}/registration_rejects")


def sync_registered_table(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Add advised L/Cs that the stored registered table lacks and the ERP has; commit the new version."""
    advices = read_table(spark, f"{warehouse}/lc_advices", LC_ADVICES)
    if advices is None:
        advices = S.advice_store(read_input(spark, root, "edi_messages"))
    # Whether an L/C is missing takes the whole table, so all of it is merged.
    return _merge_registered(spark, warehouse, lambda rows: rows, lambda old: G.sync_registered_lcs(old, advices, read_input(spark, root, "erp_lcs")))


def refresh_registered_table(spark: SparkSession, root: str, warehouse: str, lc_nos: DataFrame) -> DataFrame:
    """Add or replace the named L/Cs in the stored registered table from their latest extraction."""
    return _merge_registered(
        spark, warehouse, lambda rows: rows.join(lc_nos.select("lc_no"), "lc_no", "left_semi"),
        lambda old: G.refresh_registered_lcs(old, lc_nos, read_input(spark, root, "erp_lcs")),
    )


def _merge_registered(spark: SparkSession, warehouse: str, touched: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    path, none = f"{warehouse}/registered_lcs", spark.createDataFrame([], REGISTERED_LCS)
    merge_table(spark, path, "lc_no", touched, lambda old: merge(none if old is None else old.select(*none.columns)))
    return read_table(spark, path, REGISTERED_LCS)


# ------------------------------------------------------- snapshots and export

def save_snapshot(df: DataFrame, warehouse: str, name: str, as_of: str) -> DataFrame:
    """Dated, numbered copy of a table under ``<warehouse>/snapshots``; returns the rows written."""
    _, written = snapshot_table(df, f"{warehouse}/snapshots", name, as_of)
    return written


def export_missing_receipts(recon: DataFrame, warehouse: str, pattern: str = "") -> tuple[str, DataFrame]:
    """Write the invoices that lack a receipt as tab-separated text (a new version per run).

    ``pattern`` limits the export to invoice numbers found by a search; an
    empty one keeps all.
    """
    rows = missing_receipts(recon.where(regex_match("invoice_no", pattern)))
    return export_tsv(rows, f"{warehouse}/missing_receipts"), rows


# ------------------------------------------------------------------ daily run

def daily_reconciliation_run(spark: SparkSession, root: str, warehouse: str, as_of: str) -> DataFrame:
    """Bring every store, the reconciliation and the balances up to date; write the export; save snapshots.

    New input files are first taken in through the exactly-once intake logs
    (:mod:`lcdesk.streaming.documents`), so each XML message is parsed once,
    on the first run that sees it. Then only what the new input can have changed is built again
    (:mod:`lcdesk.streaming.upkeep`). A rerun takes in nothing new and leaves the tables as they are. Returns
    the reconciliation as committed.
    """
    inputs = input_states(spark, root, RAW_TABLES)
    logs = (PARSED_ADVICES, PARSED_RECEIPTS, *LOGGED_INPUTS)
    intake = state_generation(spark, root, ("edi_messages", *LOGGED_INPUTS), f"{warehouse}/intake/{intake_folder(root)}")
    ingest(spark, root, intake, logs)
    compact_logs(spark, intake, logs)
    now = coverage(spark, root, intake, STORE_KEYS)
    stores = {table: refresh_store(spark, root, warehouse, table, now, inputs) for table in STORE_KEYS}
    rejects = S.quarantine(log(spark, intake, PARSED_ADVICES), payer_receipts(spark, root, intake))
    commit_table(rejects, f"{warehouse}/quarantine/daily")
    commit_table(invoice_rejects(spark, root, intake), f"{warehouse}/quarantine/daily_invoices")
    recon = refresh_reconciliation(spark, warehouse, stores, now, as_of, {n: inputs[n] for n in RECONCILIATION_SOURCES})
    commit_table(R.balances_from_totals(stores["registered_lcs"], refresh_totals(spark, warehouse)), f"{warehouse}/lc_balances", key="lc_no")
    export_missing_receipts(recon, warehouse)
    for name, df in stores.items():
        snapshot_table(df, f"{warehouse}/snapshots", name, as_of)
    return recon
