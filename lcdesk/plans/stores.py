"""The six document tables, built from the raw inputs.

Every store is a pure function of its inputs, so rebuilding it over the same
input gives the same table, and rebuilding it after more input arrived is the
same as upserting the new rows into it (last write wins by the recorded time).

* advices   - L/C advice messages (LOCADV) parsed, typed and label-translated.
* receipts  - goods receipts (LOCRCT) of known payers, corrections and deletions applied.
* invoices  - ERP tax-invoice export lines with the first billing item's numbers.
* registered L/Cs - the latest ERP extraction per L/C number.
* negotiations - typed-in negotiation dates replayed with their deletions.
* counterparties - the buyer master with its edits and deletions replayed.

Rejected messages are never dropped silently: ``parse_*_messages`` keeps them
with a ``reason`` and :func:`quarantine` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import (
    parse_amount,
    parse_dotted_date,
    parse_edi_date,
    parse_plain_amount,
    translate_labels,
)
from lcdesk.operators.keyed import apply_deletions, first_per_key, latest_per_key, replay_last_event, spread_unmatched
from lcdesk.schemas import (
    COUNTERPARTIES,
    INVOICES,
    LC_ADVICES,
    NEGOTIATIONS,
    RECEIPTS,
    REGISTERED_LCS,
    column_names,
)
from lcdesk.sources.xml_documents import (
    ADVICE_FIELDS,
    RECEIPT_FIELDS,
    WELL_FORMED,
    XmlField,
    extract_by_kind,
    extract_fields,
    spread_for_parsing,
)

COMPANY = "KR10"
SALES_ORG = "S110"
ADVICE_TYPE = "LOCADV"
RECEIPT_TYPE = "LOCRCT"

MALFORMED, MISSING, BAD_VALUE = "MALFORMED", "MISSING", "BAD_VALUE"

# Columns kept next to parsed documents so that versions can be ordered.
MESSAGE_META = ["message_seq", "msg_type", "sender_id", "message_date", "received_at"]


# ------------------------------------------------------------------ selection

def select_messages(
    messages: DataFrame,
    company: str,
    msg_type: str,
    start: str | Column | None = None,
    end: str | Column | None = None,
    sender: str | None = None,
    state: str = "NORMAL",
) -> DataFrame:
    """Messages of one company, type and state, optionally within a date range or from one sender.

    ``start``/``end`` bound ``message_date`` inclusively; with only ``start``
    a single day is selected. The filters are plain comparisons, so they are
    pushed into the Parquet scan.
    """
    cond = (
        (F.col("company") == F.lit(company))
        & (F.col("msg_type") == F.lit(msg_type))
        & (F.col("state") == F.lit(state))
    )
    if start is not None:
        lo = F.to_date(F.lit(start)) if isinstance(start, str) else start
        hi = lo if end is None else (F.to_date(F.lit(end)) if isinstance(end, str) else end)
        cond = cond & (F.col("message_date") >= lo) & (F.col("message_date") <= hi)
    if sender is not None:
        cond = cond & (F.col("sender_id") == F.lit(sender))
    return messages.where(cond)


def known_payer_senders(sender_map: DataFrame, counterparties: DataFrame) -> DataFrame:
    """EDI sender ids mapped from an applicant code that some counterparty carries.

    One row per sender id with its ``applicant_code``. Both inputs are buyer
    master data, bounded by the number of buyers, not by document volume.
    """
    codes = counterparties.where(F.col("applicant_code").isNotNull()).select("applicant_code")
    return (
        sender_map.join(codes, "applicant_code", "left_semi")
        .groupBy("sender_id")
        .agg(F.min("applicant_code").alias("applicant_code"))
    )


def known_payer_sender_ids(sender_map: DataFrame, counterparties: DataFrame) -> DataFrame:
    """The sender ids of :func:`known_payer_senders`, for semi joins (repeats do not matter there)."""
    codes = counterparties.where(F.col("applicant_code").isNotNull()).select("applicant_code")
    return sender_map.join(codes, "applicant_code", "left_semi").select("sender_id")


def messages_for_payers(messages: DataFrame, senders: DataFrame) -> DataFrame:
    """Keep the messages whose sender id belongs to a known payer (a semi join: no duplicates needed)."""
    return messages.join(senders.select("sender_id"), "sender_id", "left_semi")


# -------------------------------------------------------------------- parsing

# Typed fields of each kind of document; all are dates but the amount.
ADVICE_VALUES = ("open_date", "notification_date", "delivery_date", "expiry_date", "amount")
RECEIPT_VALUES = ("issue_date", "acceptance_date", "amount")


def _typed(names: tuple[str, ...]) -> dict[str, Column]:
    """Typed values of the named fields in the struct ``x``."""
    return {n: parse_plain_amount(F.col(f"x.{n}")) if n == "amount" else parse_edi_date(F.col(f"x.{n}")) for n in names}


def _rejection(fields: tuple[XmlField, ...], names: tuple[str, ...]) -> Column:
    """Why a document whose ``fields`` are in the struct ``x`` is rejected, or null."""
    required = [F.col(f"x.{fld.name}") for fld in fields if fld.required]
    return _reason(F.col(f"x.{WELL_FORMED}"), required, [(F.col(f"x.{n}"), value) for n, value in _typed(names).items()])


def _reason(wf: Column, required: list[Column], typed: list[tuple[Column, Column]]) -> Column:
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    bad = F.lit(False)
    for raw, value in typed:
        bad = bad | (raw.isNotNull() & value.isNull())
    return (
        F.when(~wf, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING))
        .when(bad, F.lit(BAD_VALUE))
    )


def parse_advice_messages(messages: DataFrame) -> DataFrame:
    """Parse advice messages: advice columns, message metadata and ``reason``.

    ``reason`` is null for an accepted document, else ``MALFORMED``,
    ``MISSING`` (a nested element, the amount, its currency or a date is
    absent) or ``BAD_VALUE`` (a date or the amount does not parse). Every
    string column then gets the document-label translation.
    """
    x = messages.select(*MESSAGE_META, extract_fields(F.col("xml"), ADVICE_FIELDS).alias("x"))
    f = {fld.name: F.col(f"x.{fld.name}") for fld in ADVICE_FIELDS}
    typed = _typed(ADVICE_VALUES)
    out = []
    for name in column_names(LC_ADVICES):
        if name in typed:
            out.append(typed[name].alias(name))
        else:
            c = f[name]
            out.append(translate_labels(c).alias(name))
    return x.select(*out, *MESSAGE_META, _rejection(ADVICE_FIELDS, ADVICE_VALUES).alias("reason"))


def parse_receipt_messages(messages: DataFrame) -> DataFrame:
    """Parse receipt messages: receipt columns, message metadata and ``reason``.

    Rejected: not well-formed; the amount element, its currency or a date
    absent; a date or the amount unparsable. No labels are translated.
    """
    x = messages.select(*MESSAGE_META, extract_fields(F.col("xml"), RECEIPT_FIELDS).alias("x"))
    f = {fld.name: F.col(f"x.{fld.name}") for fld in RECEIPT_FIELDS}
    typed = _typed(RECEIPT_VALUES)
    out = [(typed[n] if n in typed else f[n]).alias(n) for n in column_names(RECEIPTS)]
    return x.select(*out, *MESSAGE_META, _rejection(RECEIPT_FIELDS, RECEIPT_VALUES).alias("reason"))


def judge_messages(messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame, company: str = COMPANY) -> DataFrame:
    """Message metadata, ``doc_no`` and ``reason`` of every advice and every known payer's receipt.

    The reasons are those of the two parsers above. Both kinds are taken from one scan of the
    inbox, and only the fields that can have them rejected are looked up.
    """
    rows = messages.where((F.col("company") == company) & F.col("msg_type").isin(ADVICE_TYPE, RECEIPT_TYPE) & (F.col("state") == "NORMAL"))
    is_advice = F.col("msg_type") == ADVICE_TYPE
    senders = known_payer_senders(sender_map, counterparties).select(F.col("sender_id").alias("payer_sender"))
    known = spread_for_parsing(rows).join(senders, spread_unmatched("sender_id", "message_seq", is_advice) == F.col("payer_sender"), "left")
    specs = {ADVICE_TYPE: ADVICE_FIELDS, RECEIPT_TYPE: RECEIPT_FIELDS}
    needed = {kind: tuple(f for f in fields if f.required or f.name == "doc_no") for kind, fields in specs.items()}
    x = known.where(is_advice | F.col("payer_sender").isNotNull()).select(*MESSAGE_META, extract_by_kind(F.col("xml"), F.col("msg_type"), needed).alias("x"))
    return x.select(
        *MESSAGE_META,
        F.when(is_advice, translate_labels(F.col("x.doc_no"))).otherwise(F.col("x.doc_no")).alias("doc_no"),
        F.when(is_advice, _rejection(ADVICE_FIELDS, ADVICE_VALUES)).otherwise(_rejection(RECEIPT_FIELDS, RECEIPT_VALUES)).alias("reason"),
    )


def accepted_versions(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Latest accepted version per ``doc_no`` by (received_at, message_seq).

    Redelivered copies of a message tie on the whole order and are identical,
    so they collapse here without a separate de-duplication shuffle.
    """
    ok = parsed.where(F.col("reason").isNull())
    return latest_per_key(ok.select(*columns, "received_at", "message_seq"), "doc_no", ["received_at", "message_seq"])


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """One row per rejected message_seq with its reason."""
    bad = parsed.where(F.col("reason").isNotNull()).select("message_seq", "msg_type", "sender_id", "reason")
    return bad.dropDuplicates(["message_seq"])


# --------------------------------------------------------------------- stores

# Columns that tell which version of a document is newer; written tables keep them.
MESSAGE_VERSION = ["received_at", "message_seq"]
EXPORT_VERSION = ["exported_at", "row_seq"]

def advice_messages(messages: DataFrame, company: str = COMPANY) -> DataFrame:
    return spread_for_parsing(select_messages(messages, company, ADVICE_TYPE))


def receipt_messages(
    messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame, company: str = COMPANY
) -> DataFrame:
    return messages_for_payers(
        spread_for_parsing(select_messages(messages, company, RECEIPT_TYPE)),
        known_payer_sender_ids(sender_map, counterparties),
    )


def advices_from_parsed(parsed: DataFrame, versions: bool = False) -> DataFrame:
    """Latest accepted version per advice; ``versions`` keeps the columns that order them."""
    more = MESSAGE_VERSION if versions else []
    return accepted_versions(parsed, column_names(LC_ADVICES)).select(*column_names(LC_ADVICES), *more)


def advice_store(messages: DataFrame, company: str = COMPANY) -> DataFrame:
    """The advice table: one row per advice document, the latest accepted version."""
    return advices_from_parsed(parse_advice_messages(advice_messages(messages, company)))


def receipts_from_parsed(parsed: DataFrame, deletions: DataFrame, versions: bool = False) -> DataFrame:
    latest = accepted_versions(parsed, column_names(RECEIPTS))
    kept = apply_deletions(latest, "doc_no", "received_at", deletions, "RECEIPT")
    return kept.select(*column_names(RECEIPTS), *(MESSAGE_VERSION if versions else []))


def receipt_store(
    messages: DataFrame,
    sender_map: DataFrame,
    counterparties: DataFrame,
    deletions: DataFrame,
    company: str = COMPANY,
) -> DataFrame:
    """The receipt table: known payers' receipts, latest accepted version, deletions applied."""
    parsed = parse_receipt_messages(receipt_messages(messages, sender_map, counterparties, company))
    return receipts_from_parsed(parsed, deletions)


def quarantine_by_week(judged: DataFrame) -> DataFrame:
    """Rejected messages per sender, type, reason and week (Monday) of the inbox date."""
    cols = ["message_seq", "msg_type", "sender_id", "message_date", "reason"]
    bad = judged.select(*cols).where(F.col("reason").isNotNull()).dropDuplicates(["message_seq"])
    week = F.date_trunc("week", F.col("message_date")).cast("date")
    return bad.groupBy("sender_id", "msg_type", "reason", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def quarantine(advices_parsed: DataFrame, receipts_parsed: DataFrame) -> DataFrame:
    """Every rejected advice or receipt message, once, with the first reason that applies."""
    both = advices_parsed.select("message_seq", "msg_type", "sender_id", "reason").unionByName(
        receipts_parsed.select("message_seq", "msg_type", "sender_id", "reason")
    )
    return rejected_messages(both)


def first_billing_items(items: DataFrame) -> DataFrame:
    """Billing and L/C number of each invoice's lowest ``item_seq``, copied unchanged."""
    return first_per_key(items.select("invoice_no", "item_seq", "billing_no", "lc_no"), "invoice_no", ["item_seq"]).select(
        "invoice_no", "billing_no", "lc_no"
    )


def payer_codes(counterparties: DataFrame) -> DataFrame:
    return counterparties.where(F.col("applicant_code").isNotNull()).select(F.col("applicant_code").alias("payer_code"))


def select_invoice_rows(
    rows: DataFrame, counterparties: DataFrame, period: str | None = None, sales_org: str = SALES_ORG
) -> DataFrame:
    """Detail lines (no totals) of one sales organisation for known payers, optionally one period."""
    cond = (~F.col("is_total")) & (F.col("sales_org") == F.lit(sales_org))
    if period is not None:
        cond = cond & (F.col("period") == F.lit(period))
    return rows.where(cond).join(payer_codes(counterparties), "payer_code", "left_semi")


def type_invoice_rows(rows: DataFrame) -> DataFrame:
    """Typed invoice lines with ``accepted`` telling whether date and amount parsed."""
    typed = rows.select(
        "row_seq",
        "invoice_no",
        parse_dotted_date("issue_date_text").alias("issue_date"),
        "currency",
        parse_amount("amount_text").alias("amount"),
        "exported_at",
    )
    return typed.withColumn(
        "accepted",
        F.col("issue_date").isNotNull() & F.col("amount").isNotNull() & F.col("invoice_no").isNotNull(),
    )


def invoice_batch(typed_rows: DataFrame, billing_items: DataFrame) -> DataFrame:
    """Latest accepted line per invoice with billing data; keeps ``exported_at`` for deletions."""
    ok = typed_rows.where(F.col("accepted")).select(
        "invoice_no", "issue_date", "currency", "amount", "exported_at", "row_seq"
    )
    latest = latest_per_key(ok, "invoice_no", ["exported_at", "row_seq"])
    return latest.join(first_billing_items(billing_items), "invoice_no", "left").select(
        *column_names(INVOICES), *EXPORT_VERSION
    )


def invoice_store(
    rows: DataFrame,
    billing_items: DataFrame,
    counterparties: DataFrame,
    deletions: DataFrame,
    sales_org: str = SALES_ORG,
    versions: bool = False,
) -> DataFrame:
    """The invoice table: latest export per invoice, billing data attached, deletions applied."""
    batch = invoice_batch(type_invoice_rows(select_invoice_rows(rows, counterparties, None, sales_org)), billing_items)
    kept = apply_deletions(batch, "invoice_no", "exported_at", deletions, "INVOICE")
    return kept.select(*column_names(INVOICES), *(EXPORT_VERSION if versions else []))


def type_erp_lcs(erp_lcs: DataFrame) -> DataFrame:
    """ERP L/C records typed to the registered L/C columns (keeps ``extracted_at``)."""
    return erp_lcs.select(
        "lc_no",
        "currency",
        parse_amount("amount_text").alias("amount"),
        parse_amount("balance_text").alias("erp_balance"),
        "applicant_code",
        "payment_code",
        "payment_text",
        "incoterms",
        parse_dotted_date("open_date_text").alias("open_date"),
        parse_dotted_date("delivery_date_text").alias("delivery_date"),
        parse_dotted_date("expiry_date_text").alias("expiry_date"),
        F.coalesce(F.col("partial_checked") == F.lit("True"), F.lit(False)).alias("partial_prohibited"),
        "extracted_at",
    )


def latest_erp_lcs(erp_lcs: DataFrame) -> DataFrame:
    """Latest extraction per L/C number, typed; rows tied on (lc_no, extracted_at) are copies."""
    latest = latest_per_key(erp_lcs, "lc_no", ["extracted_at"])
    return type_erp_lcs(latest).select(*column_names(REGISTERED_LCS))


def registered_lc_store(erp_lcs: DataFrame) -> DataFrame:
    """The registered L/C table: one row per L/C number, the latest extraction winning."""
    return latest_erp_lcs(erp_lcs)


def negotiation_store(entries: DataFrame, deletions: DataFrame) -> DataFrame:
    """Negotiation date per billing number after replaying entries and deletions in time order.

    An entry without a date means the day it was entered. At equal times
    entries follow ``entry_seq`` and a deletion comes after an entry.
    """
    ent = entries.select(
        "billing_no",
        F.coalesce(F.col("negotiation_date"), F.to_date("entered_at")).alias("negotiation_date"),
        F.col("entered_at").alias("at"),
        F.lit(0).alias("kind"),
        F.col("entry_seq").alias("seq"),
        F.lit(False).alias("is_delete"),
    )
    dels = deletions.where(F.upper("doc_kind") == F.lit("NEGOTIATION")).select(
        F.col("doc_key").alias("billing_no"),
        F.lit(None).cast("date").alias("negotiation_date"),
        F.col("requested_at").alias("at"),
        F.lit(1).alias("kind"),
        F.col("deletion_seq").alias("seq"),
        F.lit(True).alias("is_delete"),
    )
    events = ent.unionByName(dels).where(F.col("billing_no").isNotNull())
    return replay_last_event(events, "billing_no", ["at", "kind", "seq"]).select(*column_names(NEGOTIATIONS))


def counterparty_store(counterparties: DataFrame, edits: DataFrame, deletions: DataFrame) -> DataFrame:
    """The buyer master after whole-row edits and deletions, replayed in time order.

    The starting rows precede every event; at equal times edits follow
    ``edit_seq`` and a deletion comes after an edit. Keys are exact: nothing
    is trimmed or case-folded.
    """
    cols = column_names(COUNTERPARTIES)
    base = counterparties.select(
        *cols,
        F.lit(0).alias("phase"),
        F.lit(None).cast("timestamp_ntz").alias("at"),
        F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(False).alias("is_delete"),
    )
    ed = edits.select(
        *cols,
        F.lit(1).alias("phase"),
        F.col("edited_at").alias("at"),
        F.lit(0).alias("kind"),
        F.col("edit_seq").alias("seq"),
        F.lit(False).alias("is_delete"),
    )
    dels = deletions.where(F.upper("doc_kind") == F.lit("COUNTERPARTY")).select(
        F.col("doc_key").alias("biz_no"),
        *[F.lit(None).cast("string").alias(c) for c in cols[1:]],
        F.lit(1).alias("phase"),
        F.col("requested_at").alias("at"),
        F.lit(1).alias("kind"),
        F.col("deletion_seq").alias("seq"),
        F.lit(True).alias("is_delete"),
    )
    events = base.unionByName(ed).unionByName(dels).where(F.col("biz_no").isNotNull())
    return replay_last_event(events, "biz_no", ["phase", "at", "kind", "seq"]).select(*cols)
