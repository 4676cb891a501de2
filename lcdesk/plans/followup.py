"""Follow-up on the reconciliation: requests to buyers, matches for stray receipts, bank-holiday deadlines, month-end history."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import is_weekend
from lcdesk.operators.keyed import latest_per_key, spread_unmatched
from lcdesk.plans import reconcile as R
from lcdesk.plans import stores as S
from lcdesk.sources.tables import commit_table, written

# What each status asks of the buyer; other statuses ask nothing.
REQUESTS = {
    R.LC_EXPIRED: "EXTEND_LC",
    R.RECEIPT_MISSING: "ISSUE_RECEIPT",
    R.RECEIPT_FUTURE_DATED: "REISSUE_RECEIPT",
    R.RECEIPT_STALE: "REISSUE_RECEIPT",
}


def lc_buyers(advices: DataFrame, counterparties: DataFrame) -> DataFrame:
    """The buyer of each advised L/C: the counterparty that its last advice names."""
    named = latest_per_key(
        advices.where(F.col("lc_no").isNotNull()).select("lc_no", "applicant_biz_no", "notification_date", "doc_no"),
        "lc_no",
        ["notification_date", "doc_no"],
    )
    buyers = counterparties.select(F.col("biz_no").alias("applicant_biz_no"), F.col("name").alias("buyer_name"), "sales_rep", "sales_rep_id")
    return named.join(buyers, "applicant_biz_no").select(F.col("lc_no").alias("buyer_lc_no"), "buyer_name", "sales_rep", "sales_rep_id")


def action_requests(recon: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per invoice whose status asks something of the buyer: the request, the buyer and their sales representative.

    Invoices whose buyer is unknown stay, with nulls. ``buyers`` is the result of :func:`lc_buyers`.
    """
    request = F.create_map(*[F.lit(x) for pair in REQUESTS.items() for x in pair])[F.col("status")]
    rows = recon.where(F.col("status").isin(*REQUESTS)).withColumn("request", request)
    key = spread_unmatched(rows["lc_no"], rows["invoice_no"])
    return rows.join(buyers, key == buyers["buyer_lc_no"], "left").select(
        "invoice_no", "request", "status", "lc_no", "lc_missing", "lc_expiry_date", "invoice_issue_date",
        "receipt_issue_date", "invoice_currency", "invoice_amount", "buyer_name", "sales_rep", "sales_rep_id",
    )


def write_action_requests(recon: DataFrame, buyers: DataFrame, warehouse: str) -> DataFrame:
    """Write one list per sales representative and, apart, the requests that have none; return all requests.

    A list's folder is named after the representative's id, or their name if they have no id.
    """
    requests = written(action_requests(recon, written(buyers, f"{warehouse}/lc_buyers")), f"{warehouse}/action_requests/all")
    representative = F.coalesce(F.nullif("sales_rep_id", F.lit("")), F.nullif("sales_rep", F.lit("")))
    lists = requests.withColumn("representative", representative)
    assigned = lists.where(F.col("representative").isNotNull()).hint("rebalance", "representative")
    commit_table(assigned, f"{warehouse}/action_requests/by_representative", partition_by="representative")
    commit_table(lists.where(F.col("representative").isNull()).drop("representative"), f"{warehouse}/action_requests/unassigned")
    return requests


def orphan_receipt_matches(orphans: DataFrame, receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """For each receipt without an invoice, how many invoices without a receipt agree with it, and the only one if there is just one.

    They agree when L/C number, currency, amount and date (invoice issue, receipt
    acceptance) are equal. Nulls and an empty L/C number agree with nothing.
    """
    free = invoices.join(receipts.select("invoice_no").distinct(), "invoice_no", "left_anti").where(F.col("lc_no") != F.lit(""))
    alike = free.groupBy(
        F.col("lc_no").alias("inv_lc_no"), F.col("currency").alias("inv_currency"), F.col("amount").alias("inv_amount"), "issue_date"
    ).agg(F.count(F.lit(1)).alias("found"), F.min("invoice_no").alias("first_invoice_no"))
    rows = orphans.drop("issue_date")
    agree = (
        (spread_unmatched(rows["lc_no"], rows["doc_no"], rows["lc_no"] == F.lit("")) == alike["inv_lc_no"])
        & (rows["currency"] == alike["inv_currency"])
        & (rows["amount"] == alike["inv_amount"])
        & (rows["acceptance_date"] == alike["issue_date"])
    )
    return rows.join(alike, agree, "left").select(
        "doc_no",
        "lc_no",
        F.col("invoice_no").alias("receipt_invoice_no"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("first_invoice_no")).alias("suggested_invoice_no"),
    )


def calendar_deadlines(dates: DataFrame, calendar: DataFrame, days: int = 5) -> DataFrame:
    """``deadline``: the ``days``-th business day after each distinct ``start`` date, by a business calendar.

    A date that the calendar lacks is a business day from Monday to Friday.
    """
    # k weeks hold 5k weekdays, of which the calendar closes at most ``closed``.
    closed = calendar.where(~F.col("is_business_day") & ~is_weekend("date")).count()
    weeks = -(-(days + closed) // 5)
    later = F.explode(F.sequence(F.date_add("start", 1), F.date_add("start", 7 * weeks))).alias("date")
    ahead = dates.where(F.col("start").isNotNull()).distinct().select("start", later).join(calendar, "date", "left")
    business = ahead.where(F.coalesce(F.col("is_business_day"), ~is_weekend("date")))
    return business.groupBy("start").agg(F.get(F.sort_array(F.collect_list("date")), F.lit(days - 1)).alias("deadline"))


def holiday_due_dates(recon: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """Due date and status of each invoice by the business calendar, beside those of the Monday-Friday rule."""
    deadlines = calendar_deadlines(recon.select(F.col("receipt_issue_date").alias("start")), calendar)
    # One row per calendar day, so small whatever the number of invoices.
    rows = recon.join(F.broadcast(deadlines), F.col("receipt_issue_date") == F.col("start"), "left")
    expiry, receipt, deadline = F.col("lc_expiry_date"), F.col("receipt_issue_date"), F.col("deadline")
    status = R.negotiation_status(F.col("negotiation_date"), expiry, F.col("receipt_invoice_no"), receipt, R.as_of_literal(as_of), deadline)
    return rows.select(
        "invoice_no",
        "lc_expiry_date",
        "receipt_issue_date",
        "deadline",
        R.due_date(expiry, receipt, deadline).alias("due_date"),
        status.alias("status"),
        F.col("due_date").alias("weekday_due_date"),
        F.col("status").alias("weekday_status"),
    )


# What the written history keeps of each month end's reconciliation.
HISTORY_COLUMNS = ["month_end", "invoice_no", "status", "due_date", "lc_no", "invoice_currency", "invoice_amount", "receipt_amount"]


def month_ends(year: int) -> list[_dt.date]:
    """The last day of each month of a year."""
    return [_dt.date(year + m // 12, m % 12 + 1, 1) - _dt.timedelta(days=1) for m in range(1, 13)]


def month_ends_before(as_of: str | _dt.date, months: int = 12) -> list[_dt.date]:
    """The last ``months`` month ends before a date."""
    day = _dt.date.fromisoformat(str(as_of))
    years = range(day.year - months // 12 - 1, day.year + 1)
    return [end for year in years for end in month_ends(year) if end < day][-months:]


def reconciliation_history(
    parsed_receipts: DataFrame,
    invoice_rows: DataFrame,
    billing_items: DataFrame,
    erp_lcs: DataFrame,
    entries: DataFrame,
    deletions: DataFrame,
    counterparties: DataFrame,
    dates: Sequence[_dt.date],
) -> DataFrame:
    """The reconciliation as it stood at the end of each date (``month_end``), from only what had arrived by then.

    Each date is reconciled by itself from the rows as they are, so a task holds no more than for a single report,
    however many dates there are. Billing items and counterparties carry no
    arrival time and always count in full.
    """

    def standing(end: _dt.date) -> DataFrame:
        def arrived(rows: DataFrame, at: str) -> DataFrame:
            return rows.where(F.to_date(at) <= F.lit(end))

        deleted = arrived(deletions, "requested_at")
        return R.reconcile(
            S.invoice_store(arrived(invoice_rows, "exported_at"), billing_items, counterparties, deleted),
            S.receipts_from_parsed(arrived(parsed_receipts, "received_at"), deleted),
            S.registered_lc_store(arrived(erp_lcs, "extracted_at")),
            S.negotiation_store(arrived(entries, "entered_at"), deleted),
            end,
        ).withColumn("month_end", F.lit(end))

    # Without a shuffle in between, a task of the union would hold the joins of all dates at once.
    return reduce(DataFrame.unionByName, (standing(end).hint("rebalance") for end in dates))
