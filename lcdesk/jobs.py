"""Table-level jobs: each reads the raw input tables under ``root`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each takes the
Spark session and the folder that holds the raw tables, plus the run's
parameters as keyword arguments whose defaults are the standing monthly
report settings (company KR10, sales organisation S110, report date
2024-10-31).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcdesk.functions.columns import literal_prefix, month_bounds
from lcdesk.plans import followup as FU
from lcdesk.plans import identity as IG
from lcdesk.plans import inbox as I
from lcdesk.plans import presentation as B
from lcdesk.plans import reconcile as R
from lcdesk.plans import registration as G
from lcdesk.plans import reports as P
from lcdesk.plans import risk as RISK
from lcdesk.plans import runs as RUN
from lcdesk.plans import stores as S
from lcdesk.plans import views as V
from lcdesk.schemas import RAW_TABLES, RECONCILIATION_SOURCES, STORE_INPUTS, STORE_KEYS, STORE_TABLES
from lcdesk.sources.tables import (
    Version,
    current_version,
    input_states,
    read_input,
    read_prefix,
    read_table,
    read_version,
    warehouse_root,
    written,
)
from lcdesk.streaming import documents as ST_DOCS
from lcdesk.streaming import inbox_counts as ST_COUNTS
from lcdesk.streaming import upkeep as UPKEEP
from lcdesk.streaming.sources import stream_id

AS_OF = "2024-10-31"


class Inputs:
    """Lazily read raw tables of one root folder, and the tables written from them.

    Written tables are kept apart for each root. One is used as it is while the files of its inputs are the same;
    otherwise it is built and written first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}
        self._states: dict[str, str] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.root, name)
        return self._cache[name]

    def tables(self) -> str:
        """Folder of the tables written from this root."""
        return tables_folder(self.spark, self.root)

    def notes(self, names: Iterable[str]) -> dict:
        """What a table built from the named inputs notes about them."""
        self._states = self._states or input_states(self.spark, self.root, RAW_TABLES)
        return {"inputs": {n: self._states[n] for n in names}}

    def written(self, name: str) -> Version | None:
        """The current version of a written table, if it was built from the inputs as they are now."""
        version = current_version(self.spark, f"{self.tables()}/{name}")
        names = STORE_INPUTS.get(name, RECONCILIATION_SOURCES)
        return version if version and version.notes.get("inputs") == self.notes(names)["inputs"] else None

    def store(self, name: str, pattern: str = "") -> DataFrame:
        """One document table; with ``pattern``, an anchored search on its key, files that cannot match are left out."""
        version, schema = self.written(name), STORE_TABLES[name]
        if version is None:
            return WRITERS[name](self.spark, self.root)
        prefix = literal_prefix(pattern)
        return read_prefix(self.spark, version, STORE_KEYS[name], prefix, schema) if prefix else read_version(self.spark, version, schema)


def tables_folder(spark: SparkSession, root: str) -> str:
    """Folder in the warehouse for the tables written from one root."""
    return f"{warehouse_root(spark)}/{stream_id(root.rstrip('/'))}"


# ---------------------------------------------------------------- the stores

def advices(i: Inputs) -> DataFrame:
    """The advice table."""
    return i.store("lc_advices")


def receipts(i: Inputs) -> DataFrame:
    """The receipt table: known payers only, deletions applied."""
    return i.store("receipts")


def invoices(i: Inputs) -> DataFrame:
    """The invoice table."""
    return i.store("invoices")


def registered_lcs(i: Inputs) -> DataFrame:
    """The registered L/C table."""
    return i.store("registered_lcs")


def negotiations(i: Inputs) -> DataFrame:
    """The negotiation dates after typed entries and deletions."""
    return i.store("negotiations")


def counterparties(i: Inputs) -> DataFrame:
    """The buyer master after its edits and deletions."""
    return i.store("counterparties")


def reconciliation(i: Inputs, as_of: str = AS_OF, pattern: str = "") -> DataFrame:
    """The reconciliation for one report date, as written for the inputs as they are now.

    For another date than it was written for, only the statuses are worked out again. ``pattern`` is an anchored search on the
    invoice number; files that cannot match it are left out.
    """
    version, prefix = i.written("reconciliation"), literal_prefix(pattern)
    if version is None:
        return written_reconciliation(i, as_of)
    recon = read_prefix(i.spark, version, "invoice_no", prefix) if prefix else read_version(i.spark, version)
    return recon if version.notes["as_of"] == str(as_of) else R.at_date(recon, as_of)


def balances(i: Inputs, as_of: str = AS_OF) -> DataFrame:
    """The L/C balances for one report date."""
    return R.lc_balances(registered_lcs(i), reconciliation(i, as_of))


def written_reconciliation(i: Inputs, as_of: str = AS_OF) -> DataFrame:
    """Reconcile the written document tables, and commit and return the result."""
    notes = i.notes(RECONCILIATION_SOURCES) | {"as_of": str(as_of)}
    recon = R.reconcile(invoices(i), receipts(i), registered_lcs(i), negotiations(i), as_of, unique_keys=True)
    return written(recon, f"{i.tables()}/reconciliation", "invoice_no", notes)


def advice_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed advice table, one row per advice document, and its rejected messages."""
    i = Inputs(spark, root)
    return RUN.write_advices(i.edi_messages, i.tables(), i.notes(STORE_INPUTS["lc_advices"]))


def receipt_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the receipt table of known payers, corrections and deletions applied, and its rejected messages."""
    i = Inputs(spark, root)
    notes = i.notes(STORE_INPUTS["receipts"])
    return RUN.write_receipts(i.edi_messages, i.sender_map, i.counterparties, i.doc_deletions, i.tables(), notes)


def invoice_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the invoice table from the ERP exports, with billing and L/C numbers, and its rejected lines."""
    i = Inputs(spark, root)
    notes = i.notes(STORE_INPUTS["invoices"])
    return RUN.write_invoices(i.erp_invoice_rows, i.erp_billing_items, i.counterparties, i.doc_deletions, i.tables(), notes)


def _write_store(i: Inputs, name: str, rows: DataFrame) -> DataFrame:
    return written(rows, f"{i.tables()}/{name}", STORE_KEYS[name], i.notes(STORE_INPUTS[name]))


def registered_lc_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the registered L/C table, latest ERP extraction per L/C number."""
    i = Inputs(spark, root)
    return _write_store(i, "registered_lcs", S.registered_lc_store(i.erp_lcs))


def negotiation_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of negotiation dates per billing number."""
    i = Inputs(spark, root)
    return _write_store(i, "negotiations", S.negotiation_store(i.negotiation_entries, i.doc_deletions))


def counterparty_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the current buyer master."""
    i = Inputs(spark, root)
    return _write_store(i, "counterparties", S.counterparty_store(i.counterparties, i.counterparty_edits, i.doc_deletions))


# The job that writes each document table.
WRITERS = {
    "lc_advices": advice_store,
    "receipts": receipt_store,
    "invoices": invoice_store,
    "registered_lcs": registered_lc_store,
    "negotiations": negotiation_store,
    "counterparties": counterparty_store,
}


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every advice or receipt message the stores reject, with its reason."""
    i = Inputs(spark, root)
    return S.rejected_messages(S.judge_messages(i.edi_messages, i.sender_map, i.counterparties))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per sender, type, reason and week, to chase partners whose documents keep failing."""
    i = Inputs(spark, root)
    return S.quarantine_by_week(S.judge_messages(i.edi_messages, i.sender_map, i.counterparties))


# ------------------------------------------------------------ reconciliation

def invoice_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write, per invoice: current receipt, registered L/C, negotiation, checks, due date, status."""
    return written_reconciliation(Inputs(spark, root), as_of)


def lc_balances(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write, per registered L/C: opened, negotiated and outstanding amounts."""
    i = Inputs(spark, root)
    return written(balances(i, as_of), f"{i.tables()}/lc_balances", "lc_no")


def latest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Current receipt per invoice number."""
    return R.latest_receipts(receipts(Inputs(spark, root)))


def negotiated_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Receipt amounts of negotiated invoices per L/C number."""
    return R.negotiated_totals(reconciliation(Inputs(spark, root), as_of))


# ---------------------------------------------------------- searches & views

def advice_search(spark: SparkSession, root: str, pattern: str = r"^L\d{3}2409") -> DataFrame:
    """Advices whose L/C number matches a regular expression."""
    return V.search_advices(advices(Inputs(spark, root)), pattern)


def advice_lookup(spark: SparkSession, root: str, pattern: str = r"^LA\d{2}2410") -> DataFrame:
    """First advice whose document number matches, to start a registration."""
    return V.find_advice(Inputs(spark, root).store("lc_advices", pattern), pattern)


def lc_balance_search(spark: SparkSession, root: str, pattern: str = "2408", as_of: str = AS_OF) -> DataFrame:
    """Balances whose L/C number matches, ranked by expiry."""
    return V.search_lc_balances(balances(Inputs(spark, root), as_of), pattern)


def open_lc_balances(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """L/Cs that still have an amount left to negotiate."""
    return V.open_lc_balances(balances(Inputs(spark, root), as_of))


def reconciliation_search(spark: SparkSession, root: str, pattern: str = "^202409", as_of: str = AS_OF) -> DataFrame:
    """Reconciliation rows whose tax invoice number matches."""
    return V.search_reconciliation(reconciliation(Inputs(spark, root), as_of, pattern), pattern)


def counterparty_lookup(spark: SparkSession, root: str, pattern: str = "^9") -> DataFrame:
    """First counterparty whose business number matches, for editing."""
    return V.find_counterparty(Inputs(spark, root).store("counterparties", pattern), pattern)


def receipt_search(spark: SparkSession, root: str, pattern: str = "2410") -> DataFrame:
    """Receipts whose L/C number matches, in document-number order."""
    return V.search_receipts(receipts(Inputs(spark, root)), pattern)


def duplicate_receipts(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Receipts sharing an invoice number with another receipt."""
    return V.duplicate_receipts(receipts(Inputs(spark, root)), pattern)


def unregistered_lcs(spark: SparkSession, root: str) -> DataFrame:
    """Advised L/C numbers not yet in the registered L/C table."""
    i = Inputs(spark, root)
    return V.unregistered_lcs(advices(i), registered_lcs(i))


def lc_existence_check(spark: SparkSession, root: str) -> DataFrame:
    """For each advised L/C number, whether the ERP extractions contain it."""
    i = Inputs(spark, root)
    return V.lc_existence(advices(i), i.erp_lcs)


def missing_receipts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Invoices that still lack a goods receipt."""
    return V.missing_receipts(reconciliation(Inputs(spark, root), as_of))


# ------------------------------------------------------ reconciliation reports

def status_counts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Invoices and invoice amounts per reconciliation status and currency."""
    return P.status_counts(reconciliation(Inputs(spark, root), as_of))


def lc_drawdown_ledger(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every negotiated invoice of each L/C in date order, with the amount outstanding after it."""
    i = Inputs(spark, root)
    return P.drawdown_ledger(reconciliation(i, as_of), registered_lcs(i).withColumnRenamed("amount", "opened_amount"))


def lc_status_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Invoices and invoice amounts per L/C number and status."""
    return P.lc_status_summary(reconciliation(Inputs(spark, root), as_of))


def due_soon_worklist(spark: SparkSession, root: str, as_of: str = AS_OF, business_days: int = 3) -> DataFrame:
    """Invoices to negotiate within the next few business days, with the days left."""
    return P.due_soon_worklist(reconciliation(Inputs(spark, root), as_of), as_of, business_days)


def applicant_worklist(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per buyer and open status: invoices, amount and the earliest due date."""
    i = Inputs(spark, root)
    return P.applicant_worklist(reconciliation(i, as_of), registered_lcs(i))


def receipt_mismatches(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Invoices whose current receipt disagrees on date, currency, amount or number."""
    return P.receipt_mismatches(reconciliation(Inputs(spark, root), as_of))


def orphan_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose invoice number matches no invoice."""
    i = Inputs(spark, root)
    return P.orphan_receipts(receipts(i), invoices(i))


def orphan_negotiations(spark: SparkSession, root: str) -> DataFrame:
    """Negotiation dates whose billing number belongs to no invoice."""
    i = Inputs(spark, root)
    return P.orphan_negotiations(negotiations(i), invoices(i))


def receipt_lc_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose current receipt names another L/C number."""
    i = Inputs(spark, root)
    return P.receipt_lc_mismatch(invoices(i), receipts(i))


def status_transitions(spark: SparkSession, root: str, before: str = "2024-09-30", after: str = AS_OF) -> DataFrame:
    """Invoices whose status changed between two report dates."""
    return P.status_transitions(reconciliation(Inputs(spark, root), after), before, after)


def receipt_turnaround(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per buyer: days from tax invoice to goods receipt."""
    i = Inputs(spark, root)
    return P.receipt_turnaround(reconciliation(i, as_of), registered_lcs(i))


def invoice_receipt_amount_drift(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per buyer and invoice month: receipt minus invoice amounts of matched invoices."""
    i = Inputs(spark, root)
    return P.invoice_receipt_amount_drift(reconciliation(i, as_of), registered_lcs(i))


def monthly_negotiated_volume(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Negotiated invoices and amounts per negotiation month and receipt currency."""
    return P.monthly_negotiated_volume(reconciliation(Inputs(spark, root), as_of))


# ------------------------------------------------------------------ follow-up

def action_requests(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write, per sales representative, which L/Cs buyers must extend and which receipts they must issue."""
    i = Inputs(spark, root)
    return FU.write_action_requests(reconciliation(i, as_of), FU.lc_buyers(advices(i), counterparties(i)), i.tables())


def orphan_receipt_matches(spark: SparkSession, root: str) -> DataFrame:
    """The invoice that each receipt with an empty or mistyped invoice number may belong to."""
    i = Inputs(spark, root)
    rct, inv = receipts(i), invoices(i)
    return FU.orphan_receipt_matches(P.orphan_receipts(rct, inv), rct, inv)


def holiday_due_dates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Negotiation due dates and statuses with bank holidays, beside those of the Monday-Friday rule."""
    i = Inputs(spark, root)
    return FU.holiday_due_dates(reconciliation(i, as_of), i.business_calendar, as_of)


def reconciliations_at(i: Inputs, dates: Sequence[_dt.date]) -> DataFrame:
    """The reconciliation as it stood at each of some dates. The receipts are parsed once and written."""
    parsed = S.parse_receipt_messages(S.receipt_messages(i.edi_messages, i.sender_map, i.counterparties))
    return FU.reconciliation_history(
        written(parsed, f"{i.tables()}/parsed_receipts"), i.erp_invoice_rows, i.erp_billing_items, i.erp_lcs,
        i.negotiation_entries, i.doc_deletions, i.counterparties, dates,
    )


def reconciliation_history(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Write the reconciliation as it stood at each month end of a year, to show how the backlog developed."""
    i = Inputs(spark, root)
    return written(reconciliations_at(i, FU.month_ends(year)).select(*FU.HISTORY_COLUMNS), f"{i.tables()}/reconciliation_history")


# ------------------------------------------------------ presentation to the bank

def status_intervals(spark: SparkSession, root: str) -> DataFrame:
    """From which to which report date each invoice has each status."""
    return B.status_intervals(reconciliation(Inputs(spark, root)))


def bank_presentations(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Billings not yet negotiated: the documents the bank wants and what keeps them from being presented."""
    i = Inputs(spark, root)
    return B.bank_presentations(reconciliation(i, as_of), balances(i, as_of), advices(i))


def lc_number_repairs(spark: SparkSession, root: str) -> DataFrame:
    """The L/C that an invoice without a registered L/C probably belongs to."""
    i = Inputs(spark, root)
    return B.lc_number_repairs(invoices(i), receipts(i), registered_lcs(i), advices(i))


# ------------------------------------------------------------ balance reports

def applicant_exposure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per buyer and currency: opened, negotiated and outstanding L/C amounts."""
    return P.applicant_exposure(balances(Inputs(spark, root), as_of))


def currency_outstanding(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per currency: outstanding L/C amounts and counts of open and overdrawn L/Cs."""
    return P.currency_outstanding(balances(Inputs(spark, root), as_of))


def expiring_lcs(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """L/Cs expiring soon that still have an amount left to negotiate."""
    return P.expiring_lcs(balances(Inputs(spark, root), as_of), as_of, days)


def overdrawn_lcs(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """L/Cs whose negotiated receipts exceed the opened amount."""
    return P.overdrawn_lcs(balances(Inputs(spark, root), as_of))


def erp_balance_drift(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """L/Cs whose ERP balance differs from the computed balance."""
    return P.erp_balance_drift(balances(Inputs(spark, root), as_of))


def expiry_aging(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Outstanding L/C amounts bucketed by time to expiry, per currency."""
    return P.expiry_aging(balances(Inputs(spark, root), as_of), as_of)


# ------------------------------------------------------------- document lists

def advice_amendments(spark: SparkSession, root: str) -> DataFrame:
    """L/Cs advised more than once, with first and latest amounts and expiry."""
    return P.advice_amendments(advices(Inputs(spark, root)))


def invoices_without_billing(spark: SparkSession, root: str) -> DataFrame:
    """Invoices the ERP gave no billing or L/C number."""
    return P.invoices_without_billing(invoices(Inputs(spark, root)))


def advice_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Advices with their buyer's ERP codes and sales rep, flagging unknown buyers."""
    i = Inputs(spark, root)
    return P.enrich_advices(advices(i), counterparties(i))


def unmatched_counterparty_advices(spark: SparkSession, root: str) -> DataFrame:
    """Buyers named on advices that the buyer master lacks."""
    i = Inputs(spark, root)
    return P.unmatched_counterparty_advices(advices(i), counterparties(i))


def negotiation_entry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Billing numbers entered more than once with different dates."""
    return P.negotiation_entry_conflicts(Inputs(spark, root).negotiation_entries)


def first_billing_item(spark: SparkSession, root: str) -> DataFrame:
    """Billing and L/C number of each invoice's first billing item."""
    return S.first_billing_items(Inputs(spark, root).erp_billing_items)


# --------------------------------------------------------------------- inbox

def message_selection(
    spark: SparkSession, root: str, company: str = S.COMPANY, msg_type: str = S.RECEIPT_TYPE,
    start: str = "2024-10-01", end: str = "2024-10-31",
) -> DataFrame:
    """Distinct inbox messages of one company, type and state in a date range."""
    return I.message_selection(Inputs(spark, root).edi_messages, company, msg_type, start, end)


def invoice_row_selection(spark: SparkSession, root: str, period: str = "202410", sales_org: str = S.SALES_ORG) -> DataFrame:
    """One period's invoice lines of a sales organisation for known payers, as exported."""
    i = Inputs(spark, root)
    return S.select_invoice_rows(i.erp_invoice_rows, i.counterparties, period, sales_org).select(
        "row_seq", "payer_code", "invoice_no", "issue_date_text", "currency", "amount_text", "exported_at"
    )


def payer_receipt_messages(spark: SparkSession, root: str) -> DataFrame:
    """Receipt messages from known payers' sender ids, with the payer code."""
    i = Inputs(spark, root)
    return I.payer_receipt_messages(i.edi_messages, i.sender_map, i.counterparties)


def unknown_payer_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt senders that map to no known payer, with counts and dates."""
    i = Inputs(spark, root)
    return I.unknown_payer_receipts(i.edi_messages, i.sender_map, i.counterparties)


def invoice_export_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Export subtotals that disagree with the sum of their detail lines."""
    return I.invoice_export_total_check(Inputs(spark, root).erp_invoice_rows)


def inbox_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inbox messages per company, type and state."""
    return I.inbox_state_summary(Inputs(spark, root).edi_messages)


def sender_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Inbox messages per sender, day and type."""
    return I.sender_daily_volume(Inputs(spark, root).edi_messages)


def late_messages(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    """Messages that reached the inbox days after their inbox date."""
    return I.late_messages(Inputs(spark, root).edi_messages, min_days)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once."""
    return I.redelivered_messages(Inputs(spark, root).edi_messages)


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every inbox message: stored, replaced, deleted, rejected or not for us."""
    i = Inputs(spark, root)
    judged = S.judge_messages(i.edi_messages, i.sender_map, i.counterparties).select("message_seq", "msg_type", "doc_no", "received_at", "reason")
    return I.message_outcomes(i.edi_messages, written(judged, f"{i.tables()}/judged_messages"), i.doc_deletions)


def approx_distinct_invoices_by_sender(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tax invoices per receipt sender."""
    return I.approx_distinct_invoices_by_sender(Inputs(spark, root).edi_messages)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile invoice amounts per currency."""
    return I.approx_amount_quantiles(invoices(Inputs(spark, root)))


# -------------------------------------------------------------- registration

def port_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every port request checked: accepted or rejected, with the second pair when complete."""
    return G.validate_ports(Inputs(spark, root).port_requests)


def registration_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted registration records and, apart, the rejected requests; return the accepted ones."""
    i = Inputs(spark, root)
    return RUN.write_registration_requests(advices(i), counterparties(i), i.port_requests, i.tables())[0]


def registration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Latest port requests rejected for an invalid first port pair."""
    i = Inputs(spark, root)
    return G.registration_requests(advices(i), counterparties(i), i.port_requests)[1]


def registration_audit(spark: SparkSession, root: str) -> DataFrame:
    """Registered L/Cs that disagree with the bank's latest advice, to correct the ERP record."""
    i = Inputs(spark, root)
    return G.audit_registrations(advices(i), registered_lcs(i))


def registration_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Advised L/Cs still to be registered, with what is missing and how many invoices wait for each."""
    i = Inputs(spark, root)
    unregistered = V.unregistered_lcs(advices(i), registered_lcs(i))
    return G.registration_backlog(unregistered, advices(i), counterparties(i), i.port_requests, invoices(i))


def new_document_types(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of documents that L/Cs require but that have no label yet."""
    i = Inputs(spark, root)
    advices(i)  # written first if need be
    return G.new_document_types(i.edi_messages, read_table(spark, f"{i.tables()}/lc_advices"))


def registered_lc_sync(spark: SparkSession, root: str, cutoff: str = "2024-07-01") -> DataFrame:
    """The registered table as extracted before a cutoff, plus advised L/Cs it lacks."""
    i = Inputs(spark, root)
    synced = G.sync_registered_lcs(G.registered_before(i.erp_lcs, cutoff), advices(i), i.erp_lcs)
    return written(synced, f"{i.tables()}/registered_lcs_since_{cutoff}")


def registered_lc_refresh(
    spark: SparkSession, root: str, cutoff: str = "2024-07-01", month: str = "2024-10"
) -> DataFrame:
    """The registered table as extracted before a cutoff, with one month's L/Cs refreshed."""
    i = Inputs(spark, root)
    lo, hi = month_bounds(*[int(p) for p in month.split("-")])
    named = advices(i).where((F.col("notification_date") >= lo) & (F.col("notification_date") <= hi))
    refreshed = G.refresh_registered_lcs(G.registered_before(i.erp_lcs, cutoff), named, i.erp_lcs)
    return written(refreshed, f"{i.tables()}/registered_lcs_refreshed_{month}")


def buyer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Business numbers, ERP codes and sender ids linked into identity groups."""
    i = Inputs(spark, root)
    return IG.buyer_identity_groups(advices(i), counterparties(i), i.sender_map, registered_lcs(i))


# --------------------------------------------------------- jobs that write

def advice_monthly_load(spark: SparkSession, root: str, month: str = "2024-10", company: str = S.COMPANY) -> DataFrame:
    """Load one month of advices into the advice table; returns the batch."""
    return RUN.load_advice_month(spark, root, tables_folder(spark, root), month, company)


def receipt_monthly_load(spark: SparkSession, root: str, month: str = "2024-10", company: str = S.COMPANY) -> DataFrame:
    """Load one month of known payers' receipts into the receipt table; returns the batch."""
    return RUN.load_receipt_month(spark, root, tables_folder(spark, root), month, company)


def invoice_monthly_load(spark: SparkSession, root: str, period: str = "202410", sales_org: str = S.SALES_ORG) -> DataFrame:
    """Load one export period into the invoice table; returns the batch."""
    return RUN.load_invoice_period(spark, root, tables_folder(spark, root), period, sales_org)


def table_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Save a dated, numbered copy of the invoice table; returns the rows written."""
    i = Inputs(spark, root)
    return RUN.save_snapshot(invoices(i), i.tables(), "invoices", as_of)


def missing_receipt_export(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write the invoices lacking a receipt as tab-separated text; returns those rows."""
    i = Inputs(spark, root)
    return RUN.export_missing_receipts(reconciliation(i, as_of), i.tables())[1]


def searched_missing_receipts(spark: SparkSession, root: str, pattern: str = "^202409", as_of: str = AS_OF) -> DataFrame:
    """Write the invoices of a search that lack a receipt as tab-separated text; returns those rows."""
    i = Inputs(spark, root)
    return RUN.export_missing_receipts(reconciliation(i, as_of, pattern), i.tables(), pattern)[1]


def daily_reconciliation_run(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Update all stores, rebuild reconciliation, balances, export and snapshots; returns the reconciliation."""
    return RUN.daily_reconciliation_run(spark, root, tables_folder(spark, root), as_of)


# ----------------------------------------------------------------- streaming

def inbox_hourly_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming distinct-message counts per type and arrival hour; returns the counts table."""
    return ST_COUNTS.run_inbox_hourly_counts(spark, root)


def receipt_stream_store(spark: SparkSession, root: str) -> DataFrame:
    """Receipt table maintained from streams of messages and deletion requests."""
    return ST_DOCS.run_receipt_stream_store(spark, root)


def reconciliation_stream(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Reconciliation maintained from streams of messages, exports and typed entries."""
    return UPKEEP.run_reconciliation_stream(spark, root, as_of)


def late_negotiation_risk(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open invoices scored by their risk of missing the due date, learned from how those open at earlier month ends fared."""
    i = Inputs(spark, root)
    past = RISK.observed(reconciliations_at(i, FU.month_ends_before(as_of)), registered_lcs(i), F.col("month_end"))
    return RISK.late_negotiation_risk(reconciliation(i, as_of), written(past, f"{i.tables()}/observed_invoices"), registered_lcs(i), as_of)
