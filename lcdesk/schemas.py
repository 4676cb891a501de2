"""Schemas of the raw inputs and of the six document tables.

Raw inputs are read with these explicit schemas (never inferred), so that a
scan only materialises the columns a plan asks for and a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, B, L, I = StringType(), DateType(), TimestampNTZType(), BooleanType(), LongType(), IntegerType()

# ---------------------------------------------------------------- raw inputs

EDI_MESSAGES = _struct(
    ("message_seq", L), ("company", S), ("msg_type", S), ("sender_id", S),
    ("receiver_id", S), ("message_date", D), ("received_at", TS), ("state", S),
    ("file_name", S), ("xml", S),
)

ERP_INVOICE_ROWS = _struct(
    ("row_seq", L), ("is_total", B), ("period", S), ("sales_org", S),
    ("payer_code", S), ("invoice_no", S), ("issue_date_text", S), ("currency", S),
    ("amount_text", S), ("exported_at", TS),
)

ERP_BILLING_ITEMS = _struct(
    ("invoice_no", S), ("item_seq", I), ("billing_no", S), ("lc_no", S),
)

ERP_LCS = _struct(
    ("lc_no", S), ("currency", S), ("amount_text", S), ("balance_text", S),
    ("applicant_code", S), ("payment_code", S), ("payment_text", S), ("incoterms", S),
    ("open_date_text", S), ("delivery_date_text", S), ("expiry_date_text", S),
    ("partial_checked", S), ("extracted_at", TS),
)

NEGOTIATION_ENTRIES = _struct(
    ("entry_seq", L), ("billing_no", S), ("negotiation_date", D), ("entered_at", TS),
)

DOC_DELETIONS = _struct(
    ("deletion_seq", L), ("doc_kind", S), ("doc_key", S), ("requested_at", TS),
)

PORT_REQUESTS = _struct(
    ("request_seq", L), ("doc_no", S), ("pol", S), ("pod", S), ("pol2", S), ("pod2", S),
    ("override_payment_code", S), ("override_incoterms", S), ("requested_at", TS),
)

COUNTERPARTIES = _struct(
    ("biz_no", S), ("name", S), ("applicant_code", S), ("payment_code", S),
    ("incoterms", S), ("sales_rep", S), ("sales_rep_id", S),
)

COUNTERPARTY_EDITS = _struct(
    ("edit_seq", L), *[(f.name, f.dataType) for f in COUNTERPARTIES.fields], ("edited_at", TS),
)

SENDER_MAP = _struct(("applicant_code", S), ("sender_id", S))

BUSINESS_CALENDAR = _struct(("date", D), ("is_business_day", B))

RAW_TABLES: dict[str, StructType] = {
    "edi_messages": EDI_MESSAGES,
    "erp_invoice_rows": ERP_INVOICE_ROWS,
    "erp_billing_items": ERP_BILLING_ITEMS,
    "erp_lcs": ERP_LCS,
    "negotiation_entries": NEGOTIATION_ENTRIES,
    "doc_deletions": DOC_DELETIONS,
    "port_requests": PORT_REQUESTS,
    "counterparties": COUNTERPARTIES,
    "counterparty_edits": COUNTERPARTY_EDITS,
    "sender_map": SENDER_MAP,
    "business_calendar": BUSINESS_CALENDAR,
}

# ------------------------------------------------------------ document tables

LC_ADVICES = _struct(
    ("doc_no", S), ("issuing_bank_code", S), ("issuing_bank", S), ("lc_no", S),
    ("applicant_name", S), ("applicant_ceo", S), ("applicant_biz_no", S), ("beneficiary", S),
    ("open_date", D), ("notification_date", D), ("delivery_date", D), ("expiry_date", D),
    ("presentation_period", S), ("partial_code", S), ("goods_description", S),
    ("open_sequence", S), ("amount", MONEY), ("currency", S), ("required_documents", S),
    ("remarks", S),
)

RECEIPTS = _struct(
    ("doc_no", S), ("lc_no", S), ("invoice_no", S), ("issue_date", D),
    ("acceptance_date", D), ("amount", MONEY), ("currency", S), ("remarks", S),
)

INVOICES = _struct(
    ("invoice_no", S), ("issue_date", D), ("currency", S), ("amount", MONEY),
    ("billing_no", S), ("lc_no", S),
)

REGISTERED_LCS = _struct(
    ("lc_no", S), ("currency", S), ("amount", MONEY), ("erp_balance", MONEY),
    ("applicant_code", S), ("payment_code", S), ("payment_text", S), ("incoterms", S),
    ("open_date", D), ("delivery_date", D), ("expiry_date", D), ("partial_prohibited", B),
)

NEGOTIATIONS = _struct(("billing_no", S), ("negotiation_date", D))


STORE_TABLES: dict[str, StructType] = {
    "lc_advices": LC_ADVICES,
    "receipts": RECEIPTS,
    "invoices": INVOICES,
    "registered_lcs": REGISTERED_LCS,
    "negotiations": NEGOTIATIONS,
    "counterparties": COUNTERPARTIES,
}

# Primary key of each document table.
STORE_KEYS: dict[str, str] = {
    "lc_advices": "doc_no",
    "receipts": "doc_no",
    "invoices": "invoice_no",
    "registered_lcs": "lc_no",
    "negotiations": "billing_no",
    "counterparties": "biz_no",
}

# Raw inputs that each document table is built from.
STORE_INPUTS: dict[str, tuple[str, ...]] = {
    "lc_advices": ("edi_messages",),
    "receipts": ("edi_messages", "sender_map", "counterparties", "doc_deletions"),
    "invoices": ("erp_invoice_rows", "erp_billing_items", "counterparties", "doc_deletions"),
    "registered_lcs": ("erp_lcs",),
    "negotiations": ("negotiation_entries", "doc_deletions"),
    "counterparties": ("counterparties", "counterparty_edits", "doc_deletions"),
}
# Raw inputs behind the reconciliation.
RECONCILIATION_SOURCES: tuple[str, ...] = tuple(
    sorted({name for table in ("invoices", "receipts", "registered_lcs", "negotiations") for name in STORE_INPUTS[table]})
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
