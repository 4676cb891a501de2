"""Reports over the EDI inbox and the ERP export runs.

The inbox is the largest input. Counts are aggregates that combine within
each task before the shuffle, so a partner that sends a large share of all
messages costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import parse_amount
from lcdesk.operators.keyed import apply_deletions, latest_per_key
from lcdesk.plans.stores import (
    ADVICE_TYPE,
    COMPANY,
    RECEIPT_TYPE,
    known_payer_sender_ids,
    known_payer_senders,
    select_messages,
)
from lcdesk.schemas import MONEY
from lcdesk.sources.xml_documents import RECEIPT_FIELDS, WELL_FORMED, extract_fields, spread_for_parsing


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_seq (redelivered copies are identical rows)."""
    return messages.dropDuplicates(["message_seq"])


def message_selection(
    messages: DataFrame, company: str, msg_type: str, start: str, end: str, state: str = "NORMAL"
) -> DataFrame:
    """Distinct messages of a company, type and state with message_date in [start, end]."""
    sel = select_messages(messages, company, msg_type, start, end, state=state)
    return distinct_messages(sel.select("message_seq", "sender_id", "message_date", "received_at"))


def payer_receipt_messages(messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Receipt messages from known payers' sender ids, with the payer's applicant code."""
    senders = known_payer_senders(sender_map, counterparties)
    sel = select_messages(messages, COMPANY, RECEIPT_TYPE).select("message_seq", "sender_id")
    return distinct_messages(sel.join(senders, "sender_id", "inner")).select("message_seq", "sender_id", "applicant_code")


def unknown_payer_receipts(messages: DataFrame, sender_map: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per sender id that maps to no known payer: distinct receipt messages and date span."""
    senders = known_payer_sender_ids(sender_map, counterparties)
    sel = select_messages(messages, COMPANY, RECEIPT_TYPE)
    unknown = sel.join(senders, "sender_id", "left_anti")
    return unknown.groupBy("sender_id").agg(
        F.countDistinct("message_seq").alias("messages"),
        F.min("message_date").alias("first_date"),
        F.max("message_date").alias("last_date"),
    )


def inbox_state_summary(messages: DataFrame) -> DataFrame:
    """Per company, type and state: distinct messages and delivered rows."""
    return messages.groupBy("company", "msg_type", "state").agg(
        F.countDistinct("message_seq").alias("messages"), F.count(F.lit(1)).alias("row_count")
    )


def sender_daily_volume(messages: DataFrame) -> DataFrame:
    """Per sender, inbox date and type: distinct messages and delivered rows."""
    return messages.groupBy("sender_id", "message_date", "msg_type").agg(
        F.countDistinct("message_seq").alias("messages"), F.count(F.lit(1)).alias("row_count")
    )


def late_messages(messages: DataFrame, min_days: int = 5) -> DataFrame:
    """Distinct messages that reached us ``min_days`` or more days after their inbox date."""
    late = F.datediff(F.to_date("received_at"), F.col("message_date"))
    rows = messages.where(late >= min_days).select(
        "message_seq", "msg_type", "sender_id", "message_date", "received_at", late.cast("int").alias("days_late")
    )
    return distinct_messages(rows)


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the number of copies."""
    return (
        messages.groupBy("message_seq")
        .agg(
            F.any_value("msg_type").alias("msg_type"),
            F.any_value("sender_id").alias("sender_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


def approx_distinct_invoices_by_sender(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sender: estimated distinct non-empty tax invoice ids in its well-formed receipts.

    HyperLogLog++ with relative standard deviation ``rsd``; one sketch per
    sender, merged across tasks.
    """
    fields = tuple(f for f in RECEIPT_FIELDS if f.name == "invoice_no")
    sel = spread_for_parsing(select_messages(messages, COMPANY, RECEIPT_TYPE))
    x = sel.select("sender_id", extract_fields(F.col("xml"), fields).alias("x")).where(F.col(f"x.{WELL_FORMED}"))
    inv = F.when(F.col("x.invoice_no") != F.lit(""), F.col("x.invoice_no"))
    return x.groupBy("sender_id").agg(F.approx_count_distinct(inv, rsd).cast("double").alias("approx_invoices"))


def approx_amount_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact count of amounts and approximate 0.5, 0.9, 0.99 quantiles.

    ``percentile_approx`` returns amounts present in the data, with a rank
    error of at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.groupBy("currency")
        .agg(F.count("amount").alias("n"), q.alias("__q"))
        .select(
            "currency",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def invoice_export_total_check(rows: DataFrame) -> DataFrame:
    """Payer subtotal lines that disagree with the sum of their run's detail lines.

    A subtotal matches the detail lines of the same export run, period,
    sales organisation, payer and currency. Unparsable detail amounts count
    as lines but add nothing; an unparsable subtotal is always reported.
    """
    keys = ["exported_at", "period", "sales_org", "payer_code", "currency"]
    details = (
        rows.where(~F.col("is_total"))
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(parse_amount("amount_text")), F.lit(0)).cast(MONEY).alias("detail_sum"),
            F.count(F.lit(1)).alias("detail_rows"),
        )
    )
    subtotals = rows.where(F.col("is_total") & F.col("payer_code").isNotNull()).select(
        *keys, parse_amount("amount_text").alias("subtotal")
    )
    cond = [subtotals[k].eqNullSafe(details[k]) for k in keys]
    j = subtotals.join(details, cond, "left")
    detail_sum = F.coalesce(details["detail_sum"], F.lit(0).cast(MONEY)).cast(MONEY)
    out = j.select(
        *[subtotals[k] for k in keys],
        F.col("subtotal"),
        detail_sum.alias("detail_sum"),
        F.coalesce(details["detail_rows"], F.lit(0)).cast("long").alias("detail_rows"),
    )
    return out.where(F.col("subtotal").isNull() | (F.col("subtotal") != F.col("detail_sum")))


def message_outcomes(messages: DataFrame, parsed: DataFrame, deletions: DataFrame) -> DataFrame:
    """What became of every inbox message, redelivered copies counted once.

    ``parsed`` holds the parsed advices and known payers' receipts (``message_seq``, ``msg_type``, ``doc_no``,
    ``received_at``, ``reason``). A normal receipt that is not among them comes from an unknown payer.
    """
    kinds = ["message_seq", "company", "msg_type", "state"]
    every = messages.groupBy(*kinds).agg(F.count(F.lit(1)).alias("copies"))
    accepted = parsed.where("reason is null")
    latest = latest_per_key(accepted.select("msg_type", "doc_no", "received_at", "message_seq"), ["msg_type", "doc_no"], ["received_at", "message_seq"])
    receipts = latest.where(F.col("msg_type") == RECEIPT_TYPE)
    deleted = apply_deletions(receipts, "doc_no", "received_at", deletions, "RECEIPT", "left_semi").select("message_seq", F.lit(True).alias("deleted"))
    fates = latest.join(deleted, "message_seq", "left").select("message_seq", F.when(F.col("deleted"), "DELETED").otherwise("STORED").alias("fate"))
    read = parsed.groupBy("message_seq").agg(F.min("doc_no").alias("doc_no"), F.min("reason").alias("reason"))
    rows = every.join(read.withColumn("read", F.lit(True)), "message_seq", "left").join(fates, "message_seq", "left")
    outcome = (
        F.when(F.col("company") != COMPANY, "OTHER_COMPANY")
        .when(~F.col("msg_type").isin(ADVICE_TYPE, RECEIPT_TYPE), "OTHER_TYPE")
        .when(F.col("state") != "NORMAL", "NOT_NORMAL")
        .when(F.col("read").isNull(), "UNKNOWN_PAYER")
        .when(F.col("reason").isNotNull(), "REJECTED")
        .otherwise(F.coalesce("fate", F.lit("REPLACED")))
    )
    number = F.when(outcome.isin("STORED", "DELETED", "REPLACED"), F.col("doc_no"))
    return rows.select("message_seq", "msg_type", outcome.alias("outcome"), number.alias("doc_no"), "copies")
