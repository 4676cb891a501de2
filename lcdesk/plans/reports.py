"""Reports over the reconciliation, the balances and the document tables.

All are joins and aggregations that Spark combines before shuffling; none
collects rows to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.functions.columns import add_business_days, business_days_between
from lcdesk.operators.keyed import spread_unmatched
from lcdesk.plans.reconcile import (
    NEGOTIATED,
    NEGOTIATE_BY_DUE_DATE,
    as_of_literal,
    at_date,
    latest_receipts,
)
from lcdesk.schemas import INVOICES, MONEY, RECEIPTS, column_names
from lcdesk.sources.tables import checkpoint_root


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


# ------------------------------------------------------------ reconciliation

def status_counts(recon: DataFrame) -> DataFrame:
    """Invoices and invoice amounts per status and invoice currency."""
    return recon.groupBy("status", "invoice_currency").agg(
        F.count(F.lit(1)).alias("invoices"), _money_sum("invoice_amount").alias("invoice_amount_total")
    )


def lc_status_summary(recon: DataFrame) -> DataFrame:
    """Invoices and invoice amounts per L/C number and status."""
    return recon.groupBy("lc_no", "status").agg(
        F.count(F.lit(1)).alias("invoices"), _money_sum("invoice_amount").alias("invoice_amount_total")
    )


def due_soon_worklist(recon: DataFrame, as_of: str, business_days: int = 3) -> DataFrame:
    """Invoices to negotiate by the ``business_days``-th Monday-Friday day after ``as_of``."""
    today = as_of_literal(as_of)
    limit = add_business_days(today, business_days)
    return recon.where(
        (F.col("status") == F.lit(NEGOTIATE_BY_DUE_DATE)) & (F.col("due_date") <= limit)
    ).select(
        "invoice_no",
        "billing_no",
        "lc_no",
        "due_date",
        "invoice_currency",
        "invoice_amount",
        business_days_between(today, F.col("due_date")).alias("business_days_left"),
    )


def _with_applicant(recon: DataFrame, registered_lcs: DataFrame) -> DataFrame:
    codes = registered_lcs.select(F.col("lc_no").alias("__lc"), F.col("applicant_code"))
    key = spread_unmatched(recon["lc_no"], recon["invoice_no"])
    return recon.join(codes, key == codes["__lc"], "left").drop("__lc")


def applicant_worklist(recon: DataFrame, registered_lcs: DataFrame) -> DataFrame:
    """Per buyer (the L/C's applicant code) and open status: count, amount, earliest due date."""
    open_rows = _with_applicant(recon.where(F.col("status") != F.lit(NEGOTIATED)), registered_lcs)
    return open_rows.groupBy("applicant_code", "status").agg(
        F.count(F.lit(1)).alias("invoices"),
        _money_sum("invoice_amount").alias("invoice_amount_total"),
        F.min("due_date").alias("earliest_due_date"),
    )


def receipt_mismatches(recon: DataFrame) -> DataFrame:
    """Invoices whose current receipt disagrees on date, currency, amount or invoice number."""
    bad = ~(F.col("date_match") & F.col("currency_match") & F.col("amount_match") & F.col("invoice_no_match"))
    return recon.where(F.col("receipt_issued") & bad).select(
        "invoice_no",
        "status",
        "receipt_issue_date",
        "date_match",
        "currency_match",
        "amount_match",
        "invoice_no_match",
        (F.col("receipt_amount") - F.col("invoice_amount")).cast(MONEY).alias("amount_difference"),
    )


def orphan_receipts(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Receipts whose invoice number matches no invoice ('' never matches)."""
    inv = invoices.select(F.col("invoice_no").alias("__inv")).where(F.col("__inv") != F.lit("")).distinct()
    # Receipts with an empty invoice number can match nothing; spread them out.
    key = spread_unmatched(receipts["invoice_no"], receipts["doc_no"], receipts["invoice_no"] == F.lit(""))
    return receipts.join(inv, key == inv["__inv"], "left_anti").select(*column_names(RECEIPTS))


def orphan_negotiations(negotiations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Negotiations whose billing number (spaces kept) belongs to no invoice."""
    bills = invoices.select(F.col("billing_no").alias("__b")).where(F.col("__b").isNotNull()).distinct()
    return negotiations.join(bills, negotiations["billing_no"] == bills["__b"], "left_anti").select(
        "billing_no", "negotiation_date"
    )


def receipt_lc_mismatch(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Invoices whose current receipt names another L/C number (a null invoice L/C counts as different)."""
    rc = latest_receipts(receipts).select(
        F.col("invoice_no").alias("__inv"), F.col("doc_no").alias("receipt_doc_no"), F.col("lc_no").alias("receipt_lc_no")
    )
    j = invoices.join(rc, invoices["invoice_no"] == rc["__inv"], "inner")
    return j.where(~F.coalesce(F.col("lc_no") == F.col("receipt_lc_no"), F.lit(False))).select(
        "invoice_no", F.col("lc_no").alias("invoice_lc_no"), "receipt_doc_no", "receipt_lc_no"
    )


def status_transitions(recon: DataFrame, before: str, after: str) -> DataFrame:
    """Invoices whose status differs between two report dates.

    Both statuses are computed from the same rows; nothing is joined again.
    """
    s = at_date(at_date(recon, before).withColumnRenamed("status", "status_before"), after)
    return s.where(F.col("status_before") != F.col("status")).select("invoice_no", "status_before", F.col("status").alias("status_after"))


def receipt_turnaround(recon: DataFrame, registered_lcs: DataFrame) -> DataFrame:
    """Per buyer: receipts, mean and longest days from tax invoice to goods receipt."""
    rows = _with_applicant(recon.where(F.col("receipt_issued")), registered_lcs)
    days = F.datediff("receipt_issue_date", "invoice_issue_date")
    return rows.groupBy("applicant_code").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def invoice_receipt_amount_drift(recon: DataFrame, registered_lcs: DataFrame) -> DataFrame:
    """Per buyer and invoice month: how far receipt amounts drift from invoice amounts.

    Invoices with a receipt only; ``drift_total`` sums receipt minus invoice
    amount, ``mismatched`` counts invoices whose amounts differ.
    """
    rows = _with_applicant(recon.where(F.col("receipt_issued")), registered_lcs)
    diff = F.col("receipt_amount") - F.col("invoice_amount")
    return (
        rows.withColumn("invoice_month", F.date_format("invoice_issue_date", "yyyy-MM"))
        .groupBy("applicant_code", "invoice_month")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count(F.when(~F.col("amount_match"), 1)).alias("mismatched"),
            F.sum(diff).cast(MONEY).alias("drift_total"),
        )
    )


def monthly_negotiated_volume(recon: DataFrame) -> DataFrame:
    """Negotiated invoices and amounts per negotiation month and receipt currency."""
    return (
        recon.where(F.col("status") == F.lit(NEGOTIATED))
        .withColumn("negotiation_month", F.date_format("negotiation_date", "yyyy-MM"))
        .groupBy("negotiation_month", "receipt_currency")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.coalesce(F.sum("receipt_amount"), F.lit(0)).cast(MONEY).alias("receipt_amount_total"),
            _money_sum("invoice_amount").alias("invoice_amount_total"),
        )
    )


# ------------------------------------------------------------------ balances

def applicant_exposure(balances: DataFrame) -> DataFrame:
    """Per buyer code and currency: L/C count and opened, negotiated, outstanding totals."""
    return balances.groupBy("applicant_code", "currency").agg(
        F.count(F.lit(1)).alias("lcs"),
        _money_sum("opened_amount").alias("opened_total"),
        _money_sum("negotiated_amount").alias("negotiated_total"),
        _money_sum("outstanding_amount").alias("outstanding_total"),
    )


def currency_outstanding(balances: DataFrame) -> DataFrame:
    """Per currency: L/Cs, outstanding total, and counts of positive and negative balances."""
    o = F.col("outstanding_amount")
    return balances.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lcs"),
        _money_sum("outstanding_amount").alias("outstanding_total"),
        F.count(F.when(o > 0, 1)).alias("positive_lcs"),
        F.count(F.when(o < 0, 1)).alias("negative_lcs"),
    )


def expiring_lcs(balances: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """L/Cs expiring within ``days`` of the report date with an amount left to negotiate."""
    today = as_of_literal(as_of)
    end = F.lit(_dt.date.fromisoformat(as_of) + _dt.timedelta(days=days))
    return balances.where(
        (F.col("expiry_date") >= today) & (F.col("expiry_date") <= end) & (F.col("outstanding_amount") > 0)
    ).select(
        "lc_no",
        "applicant_code",
        "currency",
        "expiry_date",
        "outstanding_amount",
        F.datediff("expiry_date", today).cast("int").alias("days_to_expiry"),
    )


def overdrawn_lcs(balances: DataFrame) -> DataFrame:
    """L/Cs whose negotiated receipts exceed the opened amount."""
    return balances.where(F.col("outstanding_amount") < 0).select(
        "lc_no",
        "applicant_code",
        "currency",
        "opened_amount",
        "negotiated_amount",
        (-F.col("outstanding_amount")).cast(MONEY).alias("overdrawn_by"),
    )


def erp_balance_drift(balances: DataFrame) -> DataFrame:
    """L/Cs whose ERP balance differs from the balance computed from negotiated receipts."""
    return balances.where(
        F.col("erp_balance").isNotNull()
        & F.col("outstanding_amount").isNotNull()
        & (F.col("erp_balance") != F.col("outstanding_amount"))
    ).select(
        "lc_no",
        "currency",
        "erp_balance",
        "outstanding_amount",
        (F.col("erp_balance") - F.col("outstanding_amount")).cast(MONEY).alias("drift"),
    )


def expiry_aging(balances: DataFrame, as_of: str) -> DataFrame:
    """Outstanding amounts bucketed by days to expiry, per currency."""
    today = as_of_literal(as_of)
    days = F.datediff("expiry_date", today)
    bucket = (
        F.when(F.col("expiry_date").isNull(), F.lit("NO_EXPIRY"))
        .when(F.col("expiry_date") < today, F.lit("EXPIRED"))
        .when(days <= 30, F.lit("DAYS_0_30"))
        .when(days <= 90, F.lit("DAYS_31_90"))
        .otherwise(F.lit("DAYS_91_PLUS"))
    )
    return (
        balances.where(F.col("outstanding_amount") > 0)
        .withColumn("bucket", bucket)
        .groupBy("bucket", "currency")
        .agg(F.count(F.lit(1)).alias("lcs"), _money_sum("outstanding_amount").alias("outstanding_total"))
    )


# ------------------------------------------------------------ document lists

def advice_amendments(advices: DataFrame) -> DataFrame:
    """L/Cs advised more than once: first and latest amount, latest expiry, by (notification date, doc no)."""
    order = F.struct("notification_date", "doc_no")
    latest = F.max_by(F.struct("doc_no", "open_sequence", "amount", "expiry_date"), order)
    return (
        advices.groupBy("lc_no")
        .agg(
            F.count(F.lit(1)).alias("advices"),
            latest.alias("__last"),
            F.min_by("amount", order).alias("first_amount"),
        )
        .where(F.col("advices") >= 2)
        .select(
            "lc_no",
            "advices",
            F.col("__last.doc_no").alias("latest_doc_no"),
            F.col("__last.open_sequence").alias("latest_open_sequence"),
            F.col("__last.amount").alias("latest_amount"),
            F.col("__last.expiry_date").alias("latest_expiry_date"),
            "first_amount",
        )
    )


def invoices_without_billing(invoices: DataFrame) -> DataFrame:
    """Invoices without a billing number, or with no or an empty L/C number."""
    return invoices.where(
        F.col("billing_no").isNull() | F.col("lc_no").isNull() | (F.col("lc_no") == F.lit(""))
    ).select(*column_names(INVOICES))


def enrich_advices(advices: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Advices with their buyer's ERP codes and sales rep; ``counterparty_found`` flags a known buyer."""
    cp = counterparties.select(
        F.col("biz_no").alias("__biz"), "applicant_code", "payment_code", "incoterms", "sales_rep", "sales_rep_id"
    )
    j = advices.join(cp, advices["applicant_biz_no"] == cp["__biz"], "left")
    return j.select(
        "doc_no",
        "lc_no",
        "applicant_biz_no",
        F.col("__biz").isNotNull().alias("counterparty_found"),
        "applicant_code",
        "payment_code",
        "incoterms",
        "sales_rep",
        "sales_rep_id",
    )


def unmatched_counterparty_advices(advices: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Buyers named on advices but missing from the buyer master, with counts and a name."""
    missing = advices.join(
        counterparties.select(F.col("biz_no").alias("applicant_biz_no")), "applicant_biz_no", "left_anti"
    )
    return missing.groupBy("applicant_biz_no").agg(
        F.max_by("applicant_name", "doc_no").alias("applicant_name"),
        F.count(F.lit(1)).alias("advices"),
        F.countDistinct("lc_no").alias("lcs"),
    )


def negotiation_entry_conflicts(entries: DataFrame) -> DataFrame:
    """Billing numbers entered more than once with different effective dates."""
    eff = F.coalesce(F.col("negotiation_date"), F.to_date("entered_at"))
    return (
        entries.withColumn("__d", eff)
        .groupBy("billing_no")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.countDistinct("__d").alias("__dates"),
            F.min("__d").alias("first_date"),
            F.max("__d").alias("last_date"),
        )
        .where(F.col("__dates") >= 2)
        .drop("__dates")
    )


def drawdown_ledger(recon: DataFrame, balances: DataFrame) -> DataFrame:
    """Negotiated invoices per L/C in date order, numbered, with the amount still outstanding after each.

    Currencies are never converted. The outstanding amount may be negative and is
    null when the opened amount is null; after the last invoice it equals the L/C's balance.

    Running totals are taken over one row per L/C and date first, so that the invoices of a
    busy L/C are sorted and summed day by day in several tasks. The rows are written once to the
    checkpoint folder, because both steps read them.
    """
    drawn = F.coalesce("receipt_amount", F.lit(0)).cast(MONEY)
    opened = balances.select("lc_no", "opened_amount")
    rows = recon.where(F.col("status") == F.lit(NEGOTIATED)).withColumn("drawn_amount", drawn).join(opened, "lc_no")
    checkpoint_root(recon.sparkSession)
    rows = rows.select("lc_no", "negotiation_date", "billing_no", "invoice_no", "receipt_currency", "drawn_amount", "opened_amount").checkpoint()
    days = rows.groupBy(F.col("lc_no").alias("__lc"), F.col("negotiation_date").alias("__day")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("drawn_amount").alias("__drawn")
    )
    earlier = Window.partitionBy("__lc").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "__lc",
        "__day",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__draws_before"),
        F.coalesce(F.sum("__drawn").over(earlier), F.lit(0)).alias("__drawn_before"),
    )
    rows = rows.join(days, (F.col("lc_no") == F.col("__lc")) & F.col("negotiation_date").eqNullSafe(F.col("__day")))
    # Rows that are already dealt by L/C would stay so.
    rows = rows.repartition("lc_no", "negotiation_date")
    order = Window.partitionBy("lc_no", "negotiation_date").orderBy("invoice_no")
    so_far = F.col("__drawn_before") + F.sum("drawn_amount").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "lc_no",
        (F.col("__draws_before") + F.row_number().over(order)).cast("bigint").alias("draw_no"),
        "negotiation_date",
        "billing_no",
        "invoice_no",
        "receipt_currency",
        "drawn_amount",
        "opened_amount",
        (F.col("opened_amount") - so_far).cast(MONEY).alias("outstanding_after"),
    )
