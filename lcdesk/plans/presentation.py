"""From the reconciliation to the bank: what can be presented, what holds it back, and until when."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import negotiation_deadline
from lcdesk.operators.keyed import latest_per_key, spread_unmatched
from lcdesk.plans import reconcile as R
from lcdesk.schemas import MONEY


def status_intervals(recon: DataFrame) -> DataFrame:
    """From which to which report date each invoice has each status; null where a run has no beginning or end.

    The statuses of all dates follow from the dates in a reconciliation row, so no row is
    joined or repeated for every day. The runs of an invoice cover all dates once.
    """
    expiry, receipt, deadline = F.col("lc_expiry_date"), F.col("receipt_issue_date"), negotiation_deadline("receipt_issue_date")
    always = F.lit(None).cast("date")

    def run(status: str, first: Column, last: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(status).alias("status"), first.alias("valid_from"), last.alias("valid_to")))

    open_lc = F.col("negotiation_date").isNull() & expiry.isNotNull()
    issued = open_lc & F.col("receipt_invoice_no").isNotNull()
    dated = issued & receipt.isNotNull()
    runs = F.array(
        run(R.NEGOTIATED, always, always, F.col("negotiation_date").isNotNull()),
        run(R.LC_EXPIRED, always, always, F.col("negotiation_date").isNull() & expiry.isNull()),
        run(R.RECEIPT_MISSING, always, expiry, open_lc & F.col("receipt_invoice_no").isNull()),
        run(R.RECEIPT_STALE, always, expiry, issued & receipt.isNull()),
        run(R.RECEIPT_FUTURE_DATED, always, F.least(expiry, F.date_sub(receipt, 1)), dated),
        run(R.NEGOTIATE_BY_DUE_DATE, receipt, F.least(expiry, F.date_sub(deadline, 1)), dated & (receipt <= expiry)),
        run(R.RECEIPT_STALE, deadline, expiry, dated & (deadline <= expiry)),
        run(R.LC_EXPIRED, F.date_add(expiry, 1), always, open_lc),
    )
    return recon.select("invoice_no", "due_date", F.explode(F.array_compact(runs)).alias("run")).select("invoice_no", "run.*", "due_date")


def lc_number_repairs(invoices: DataFrame, receipts: DataFrame, registered_lcs: DataFrame, advices: DataFrame) -> DataFrame:
    """For invoices whose L/C number is not registered: the L/C they probably belong to, and what to do.

    Numbers are compared without spaces and without regard to the case of A-Z, both the invoice's own and that on its current
    receipt. Candidates are counted for each such form before they are joined, so one row is found for each.
    """

    def form(number: str) -> Column:
        return F.nullif(F.translate(F.col(number), "abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.lit(""))

    known = registered_lcs.select("lc_no", F.lit(True).alias("registered")).unionByName(advices.select("lc_no", F.lit(False).alias("registered")))
    known = known.groupBy("lc_no").agg(F.max("registered").alias("registered")).withColumn("form", form("lc_no")).where("form is not null")
    forms = known.groupBy("form").agg(F.count(F.lit(1)).alias("n"), F.min("lc_no").alias("lc"), F.max("registered").alias("registered"))
    named = spread_unmatched(invoices["lc_no"], invoices["invoice_no"])
    numbers = registered_lcs.select(F.col("lc_no").alias("__registered"))
    open_ones = invoices.join(numbers, named == numbers["__registered"], "left_anti").select("invoice_no", "lc_no")
    current = R.latest_receipts(receipts).select("invoice_no", F.col("lc_no").alias("receipt_lc_no"))
    rows = open_ones.join(current, "invoice_no", "left").withColumn("own", form("lc_no")).withColumn("other", form("receipt_lc_no"))
    rows = rows.withColumn("other", F.when(~F.col("own").eqNullSafe(F.col("other")), F.col("other")))
    for side in ("own", "other"):
        found = forms.select(*[F.col(c).alias(f"{side}_{c}") for c in forms.columns])
        rows = rows.join(found, spread_unmatched(rows[side], rows["invoice_no"]) == found[f"{side}_form"], "left")
    count = F.coalesce("own_n", F.lit(0)) + F.coalesce("other_n", F.lit(0))
    sure = F.coalesce("own_registered", "other_registered")
    remedy = F.when(count == 0, "UNKNOWN").when(count > 1, "REVIEW").when(sure, "CORRECT").otherwise("REGISTER")
    return rows.select(
        "invoice_no", "lc_no", "receipt_lc_no", count.cast("bigint").alias("candidates"),
        F.when(count == 1, F.coalesce("own_lc", "other_lc")).alias("suggested_lc_no"), remedy.alias("remedy"),
    )


def last_advices(advices: DataFrame, *columns: str) -> DataFrame:
    """The latest advice of each L/C by notification date, then document number."""
    return latest_per_key(advices.select("lc_no", "notification_date", "doc_no", *columns), "lc_no", ["notification_date", "doc_no"])


def beyond_balance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks billings that what is left of their L/C does not cover; rows come in the order in which they are served.

    Whether one is covered depends on which of the earlier ones were, so the rows pass as a
    stream; only the amount left of the current L/C is held.
    """
    lc_no, left = None, None
    for batch in batches:
        short = []
        for number, outstanding, amount in zip(batch["lc_no"], batch["outstanding_amount"], batch["receipt_amount"]):
            if number != lc_no:
                lc_no, left = number, outstanding
            fits = left is not None and left >= amount
            left = left - amount if fits else left
            short.append(not fits)
        yield pd.DataFrame({"short_lc_no": batch["lc_no"], "short_billing_no": batch["billing_no"]})[short]


def bank_presentations(recon: DataFrame, balances: DataFrame, advices: DataFrame) -> DataFrame:
    """Per billing and L/C not yet negotiated: the documents the bank wants, and what keeps it from being presented.

    ``STATUS`` and ``MISMATCH`` come from the billing's invoices. The others are served by due date from what is outstanding on
    the L/C; ``BALANCE`` marks those it no longer covers. Currencies are never converted.
    """
    agrees = F.col("date_match") & F.col("currency_match") & F.col("amount_match") & F.col("invoice_no_match")
    pairs = recon.where(F.col("billing_no").isNotNull() & (F.col("status") != R.NEGOTIATED)).groupBy("billing_no", "lc_no").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("due_date").alias("due_date"),
        F.coalesce(F.sum("receipt_amount"), F.lit(0)).cast(MONEY).alias("receipt_amount"),
        F.every(F.col("status") == R.NEGOTIATE_BY_DUE_DATE).alias("timely"),
        F.every(agrees).alias("agrees"),
    )
    lcs = balances.select(F.col("lc_no").alias("b_lc_no"), "outstanding_amount")
    wanted = last_advices(advices, "required_documents").select(F.col("lc_no").alias("a_lc_no"), "required_documents")
    key = spread_unmatched(pairs["lc_no"], pairs["billing_no"])
    rows = pairs.join(lcs, key == lcs["b_lc_no"], "left").join(wanted, key == wanted["a_lc_no"], "left")
    ready = rows.where("timely and agrees").select("lc_no", "due_date", "billing_no", "outstanding_amount", "receipt_amount")
    served = ready.repartition("lc_no").sortWithinPartitions("lc_no", "due_date", "billing_no")
    short = served.mapInPandas(beyond_balance, "short_lc_no string, short_billing_no string")
    rows = rows.join(short, (rows["billing_no"] == short["short_billing_no"]) & (rows["lc_no"] == short["short_lc_no"]), "left")
    blocker = F.when(~F.col("timely"), "STATUS").when(~F.col("agrees"), "MISMATCH").when(F.col("short_billing_no").isNotNull(), "BALANCE")
    return rows.select(
        "billing_no", "lc_no", "invoices", "due_date", "receipt_amount", "outstanding_amount", blocker.alias("blocker"), "required_documents"
    )
