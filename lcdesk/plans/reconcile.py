"""Invoice reconciliation and L/C balances.

For every invoice: its current goods receipt (highest document number), its
registered L/C and its negotiation, four match checks, the negotiation due
date and a status. From that, per L/C: opened, negotiated and outstanding
amounts.

The plan is three equi left joins from the invoices and one aggregation, all
declared as DataFrame operations; Spark picks broadcast or sort-merge joins
at run time from the measured sizes (adaptive execution) and splits skewed
join partitions, e.g. an L/C with a very large share of the invoices.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import flag_equal, is_weekend, negotiation_deadline
from lcdesk.operators.keyed import latest_per_key, spread_unmatched
from lcdesk.schemas import MONEY, RECEIPTS, REGISTERED_LCS, column_names

# Status codes, in the order in which they are tested.
NEGOTIATED = "NEGOTIATED"
LC_EXPIRED = "LC_EXPIRED"
RECEIPT_MISSING = "RECEIPT_MISSING"
RECEIPT_FUTURE_DATED = "RECEIPT_FUTURE_DATED"
RECEIPT_STALE = "RECEIPT_STALE"
NEGOTIATE_BY_DUE_DATE = "NEGOTIATE_BY_DUE_DATE"

# Display text of each status code.
STATUS_LABELS: dict[str, str] = {
    NEGOTIATED: "네고완료",
    LC_EXPIRED: "신용장 유효기간 만료",
    RECEIPT_MISSING: "세금계산서가 발행되었으니 10일 이내 물품수령증 발행 필요\n(중소기업이 구매하는 경우는 예외)",
    RECEIPT_FUTURE_DATED: "물품수령증 날짜가 오늘 이후이므로 재발행 필요",
    RECEIPT_STALE: "물품수령증 발급일자로부터 5일 경과, 재발급필요",
    NEGOTIATE_BY_DUE_DATE: "Due date이내에 네고 필요",
}

RECONCILIATION_COLUMNS = [
    "status", "negotiation_date", "due_date", "receipt_issued", "billing_no", "lc_no",
    "lc_expiry_date", "receipt_issue_date", "invoice_issue_date", "receipt_acceptance_date",
    "date_match", "lc_delivery_date", "invoice_currency", "receipt_currency", "currency_match",
    "invoice_amount", "receipt_amount", "amount_match", "invoice_no", "receipt_invoice_no",
    "invoice_no_match", "receipt_remarks", "lc_missing", "receipt_on_weekend",
]

BALANCE_COLUMNS = [
    "opened_amount", "negotiated_amount", "outstanding_amount", "lc_no", "currency", "amount",
    "erp_balance", "applicant_code", "payment_code", "payment_text", "incoterms", "open_date",
    "delivery_date", "expiry_date", "partial_prohibited",
]


def as_of_literal(as_of: str | _dt.date) -> Column:
    """The report date as a date literal (never the clock)."""
    return F.lit(_dt.date.fromisoformat(str(as_of)))


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """Current receipt per invoice number: the greatest ``doc_no`` in string order.

    One row per distinct ``invoice_no`` ('' included), whatever the dates.
    """
    return latest_per_key(receipts.select(*column_names(RECEIPTS)), "invoice_no", ["doc_no"])


def join_documents(
    invoices: DataFrame,
    receipts: DataFrame,
    registered_lcs: DataFrame,
    negotiations: DataFrame,
    unique_keys: bool = False,
) -> DataFrame:
    """Invoices with their current receipt, registered L/C and negotiation (left joins).

    Keys match exactly and a null key matches nothing. Registered L/Cs and
    negotiations are reduced to one row per key first, so a repeated key can
    never multiply invoice rows.
    """
    inv = invoices.select(
        "invoice_no",
        F.col("issue_date").alias("invoice_issue_date"),
        F.col("currency").alias("invoice_currency"),
        F.col("amount").alias("invoice_amount"),
        "billing_no",
        "lc_no",
    )
    rc = latest_receipts(receipts).select(
        F.col("invoice_no").alias("receipt_invoice_no"),
        F.col("issue_date").alias("receipt_issue_date"),
        F.col("acceptance_date").alias("receipt_acceptance_date"),
        F.col("amount").alias("receipt_amount"),
        F.col("currency").alias("receipt_currency"),
        F.col("remarks").alias("receipt_remarks"),
    )
    # Stored tables hold one row per key. Joined as they are, adaptive execution
    # can split an L/C with very many invoices; it cannot behind an aggregate.
    lcs = registered_lcs.select("lc_no", "expiry_date", "delivery_date")
    if not unique_keys:
        lcs = latest_per_key(lcs, "lc_no", ["expiry_date", "delivery_date"])
    lcs = lcs.select(
        F.col("lc_no").alias("reg_lc_no"),
        F.col("expiry_date").alias("lc_expiry_date"),
        F.col("delivery_date").alias("lc_delivery_date"),
    )
    neg = negotiations.select("billing_no", "negotiation_date")
    if not unique_keys:
        neg = neg.groupBy("billing_no").agg(F.max("negotiation_date").alias("negotiation_date"))
    neg = neg.withColumnRenamed("billing_no", "neg_billing_no")
    j = inv.join(rc, inv["invoice_no"] == rc["receipt_invoice_no"], "left")
    # Invoices without an L/C or billing number match nothing; their join keys
    # are spread so that they do not all land in one partition.
    j = j.join(lcs, spread_unmatched(j["lc_no"], j["invoice_no"]) == lcs["reg_lc_no"], "left")
    j = j.join(neg, spread_unmatched(j["billing_no"], j["invoice_no"]) == neg["neg_billing_no"], "left")
    return j


def due_date(expiry: Column, receipt_date: Column, deadline: Column | None = None) -> Column:
    """Earlier of L/C expiry and the receipt deadline; expiry alone without a receipt; null without an L/C.

    Without ``deadline`` it is the fifth Monday-Friday day after the receipt date.
    """
    deadline = negotiation_deadline(receipt_date) if deadline is None else deadline
    return (
        F.when(expiry.isNull(), F.lit(None).cast("date"))
        .when(receipt_date.isNull(), expiry)
        .otherwise(F.least(expiry, deadline))
    )


def negotiation_status(
    negotiation_date: Column,
    expiry: Column,
    receipt_invoice_no: Column,
    receipt_date: Column,
    as_of: Column,
    deadline: Column | None = None,
) -> Column:
    """The first of the six ordered status codes that applies; ``deadline`` as in :func:`due_date`."""
    deadline = negotiation_deadline(receipt_date) if deadline is None else deadline
    return (
        F.when(negotiation_date.isNotNull(), F.lit(NEGOTIATED))
        .when(expiry.isNull() | (expiry < as_of), F.lit(LC_EXPIRED))
        .when(receipt_invoice_no.isNull(), F.lit(RECEIPT_MISSING))
        .when(receipt_date > as_of, F.lit(RECEIPT_FUTURE_DATED))
        .when(receipt_date.isNull() | (deadline <= as_of), F.lit(RECEIPT_STALE))
        .otherwise(F.lit(NEGOTIATE_BY_DUE_DATE))
    )


def status_label(status: Column) -> Column:
    """Display text of a status code."""
    out = F.lit(None).cast("string")
    for code, text in reversed(list(STATUS_LABELS.items())):
        out = F.when(status == F.lit(code), F.lit(text)).otherwise(out)
    return out


def reconcile(
    invoices: DataFrame,
    receipts: DataFrame,
    registered_lcs: DataFrame,
    negotiations: DataFrame,
    as_of: str | _dt.date,
    with_label: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """One row per invoice with match checks, negotiation due date and status.

    With ``with_label`` a last column ``status_text`` carries the display
    text of the status for the work lists. ``unique_keys`` says that the L/C and
    negotiation tables hold one row per key, as the stored ones do.
    """
    out = checked(join_documents(invoices, receipts, registered_lcs, negotiations, unique_keys), as_of_literal(as_of))
    return out.withColumn("status_text", status_label(F.col("status"))) if with_label else out


def checked(joined: DataFrame, today: Column) -> DataFrame:
    """Joined documents with match checks, negotiation due date and the status of ``today``."""
    exp, rdate = F.col("lc_expiry_date"), F.col("receipt_issue_date")
    return joined.select(
        negotiation_status(F.col("negotiation_date"), exp, F.col("receipt_invoice_no"), rdate, today).alias("status"),
        "negotiation_date",
        due_date(exp, rdate).alias("due_date"),
        F.col("receipt_amount").isNotNull().alias("receipt_issued"),
        "billing_no",
        "lc_no",
        "lc_expiry_date",
        "receipt_issue_date",
        "invoice_issue_date",
        "receipt_acceptance_date",
        flag_equal("receipt_acceptance_date", "invoice_issue_date").alias("date_match"),
        "lc_delivery_date",
        "invoice_currency",
        "receipt_currency",
        flag_equal("invoice_currency", "receipt_currency").alias("currency_match"),
        "invoice_amount",
        "receipt_amount",
        flag_equal("invoice_amount", "receipt_amount").alias("amount_match"),
        "invoice_no",
        "receipt_invoice_no",
        flag_equal("invoice_no", "receipt_invoice_no").alias("invoice_no_match"),
        "receipt_remarks",
        F.col("reg_lc_no").isNull().alias("lc_missing"),
        F.coalesce(is_weekend(rdate), F.lit(False)).alias("receipt_on_weekend"),
    )


def at_date(recon: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """The reconciliation as it reads on another report date: only the status depends on it."""
    args = (F.col("negotiation_date"), F.col("lc_expiry_date"), F.col("receipt_invoice_no"), F.col("receipt_issue_date"))
    return recon.withColumn("status", negotiation_status(*args, as_of_literal(as_of)))


def negotiated_totals(recon: DataFrame) -> DataFrame:
    """Per non-null L/C number: summed receipt amount of negotiated invoices (0 when all null) and their count."""
    return (
        recon.where((F.col("status") == F.lit(NEGOTIATED)) & F.col("lc_no").isNotNull())
        .groupBy("lc_no")
        .agg(
            F.coalesce(F.sum("receipt_amount"), F.lit(0)).cast(MONEY).alias("negotiated_amount"),
            F.count(F.lit(1)).alias("invoices"),
        )
    )


def lc_balances(registered_lcs: DataFrame, recon: DataFrame) -> DataFrame:
    """Per registered L/C: opened, negotiated and outstanding amounts, other columns passed through."""
    return balances_from_totals(registered_lcs, negotiated_totals(recon))


def balances_from_totals(registered_lcs: DataFrame, totals: DataFrame) -> DataFrame:
    """:func:`lc_balances` from the result of :func:`negotiated_totals`.

    Currencies are never converted. Outstanding may be negative and is null
    when the opened amount is null.
    """
    totals = totals.select(F.col("lc_no").alias("t_lc_no"), "negotiated_amount")
    lcs = registered_lcs.select(*column_names(REGISTERED_LCS))
    j = lcs.join(totals, lcs["lc_no"] == totals["t_lc_no"], "left")
    negotiated = F.coalesce(F.col("negotiated_amount"), F.lit(0).cast(MONEY)).cast(MONEY)
    return j.select(
        F.col("amount").alias("opened_amount"),
        negotiated.alias("negotiated_amount"),
        (F.col("amount") - negotiated).cast(MONEY).alias("outstanding_amount"),
        *[c for c in column_names(REGISTERED_LCS)],
    ).select(*BALANCE_COLUMNS)
