"""Registering advised L/Cs in the ERP and keeping the local copy in step.

* :func:`validate_ports` checks each port request.
* :func:`registration_requests` builds the record to key into the ERP per
  advice with a valid latest request; rejected requests are returned apart.
* :func:`sync_registered_lcs` adds advised L/Cs that the ERP has but the
  local table lacks, never touching rows already there.
* :func:`refresh_registered_lcs` adds or replaces a named list of L/Cs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.functions.columns import DOCUMENT_LABELS, format_erp_date, has_length, partial_prohibited, split_port
from lcdesk.operators.keyed import latest_per_key, upsert
from lcdesk.plans.presentation import last_advices
from lcdesk.plans.stores import latest_erp_lcs
from lcdesk.schemas import REGISTERED_LCS, column_names
from lcdesk.sources.xml_documents import XmlField, extract_fields, spread_for_parsing

FIRST_PAIR_INVALID = "FIRST_PAIR_INVALID"

REGISTRATION_COLUMNS = [
    "doc_no", "lc_no", "applicant_code", "pol_country", "pol_port", "pod_country", "pod_port",
    "pol2_country", "pol2_port", "pod2_country", "pod2_port", "sales_rep", "sales_rep_id",
    "currency", "amount", "payment_code", "incoterms", "open_date_text", "delivery_date_text",
    "expiry_date_text", "partial_prohibited", "notify_party", "consignee",
]


def _first_pair_ok():
    return has_length("pol", 5) & has_length("pod", 5)


def _second_pair_ok():
    return has_length("pol2", 5) & has_length("pod2", 5)


def validate_ports(requests: DataFrame) -> DataFrame:
    """Per request: accepted when pol and pod have 5 characters as given; the second pair only when complete."""
    ok = _first_pair_ok()
    use2 = ok & _second_pair_ok()
    return requests.select(
        "request_seq",
        "doc_no",
        "pol",
        "pod",
        ok.alias("accepted"),
        F.when(use2, F.col("pol2")).alias("pol2_used"),
        F.when(use2, F.col("pod2")).alias("pod2_used"),
        F.when(~ok, F.lit(FIRST_PAIR_INVALID)).alias("reason"),
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """Only the latest request per advice (greatest requested_at, then request_seq)."""
    return latest_per_key(requests, "doc_no", ["requested_at", "request_seq"])


def registration_requests(
    advices: DataFrame, counterparties: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(accepted registration records, rejected requests) for advices with a latest request."""
    latest = latest_requests(requests)
    checked = latest.withColumn("__ok", _first_pair_ok()).withColumn("__ok2", _second_pair_ok())
    with_advice = checked.join(advices, "doc_no", "inner")
    rejected = with_advice.where(~F.col("__ok")).select(
        "request_seq", "doc_no", "pol", "pod", F.lit(FIRST_PAIR_INVALID).alias("reason")
    )
    cp = counterparties.select(
        F.col("biz_no").alias("__biz"),
        F.col("name").alias("__name"),
        F.col("applicant_code").alias("__app"),
        F.col("payment_code").alias("__pay"),
        F.col("incoterms").alias("__inco"),
        F.col("sales_rep").alias("__rep"),
        F.col("sales_rep_id").alias("__rep_id"),
    )
    acc = with_advice.where(F.col("__ok"))
    j = acc.join(cp, acc["applicant_biz_no"] == cp["__biz"], "left")
    pol_c, pol_p = split_port("pol")
    pod_c, pod_p = split_port("pod")
    pol2_c, pol2_p = split_port("pol2")
    pod2_c, pod2_p = split_port("pod2")
    two = F.col("__ok2")
    records = j.select(
        "doc_no",
        "lc_no",
        F.col("__app").alias("applicant_code"),
        pol_c.alias("pol_country"),
        pol_p.alias("pol_port"),
        pod_c.alias("pod_country"),
        pod_p.alias("pod_port"),
        F.when(two, pol2_c).alias("pol2_country"),
        F.when(two, pol2_p).alias("pol2_port"),
        F.when(two, pod2_c).alias("pod2_country"),
        F.when(two, pod2_p).alias("pod2_port"),
        F.col("__rep").alias("sales_rep"),
        F.col("__rep_id").alias("sales_rep_id"),
        "currency",
        "amount",
        F.coalesce(F.col("override_payment_code"), F.col("__pay")).alias("payment_code"),
        F.coalesce(F.col("override_incoterms"), F.col("__inco")).alias("incoterms"),
        format_erp_date("open_date").alias("open_date_text"),
        format_erp_date("delivery_date").alias("delivery_date_text"),
        format_erp_date("expiry_date").alias("expiry_date_text"),
        partial_prohibited("partial_code").alias("partial_prohibited"),
        F.col("__name").alias("notify_party"),
        F.col("__name").alias("consignee"),
    )
    return records, rejected


def registered_before(erp_lcs: DataFrame, cutoff: str) -> DataFrame:
    """The registered L/C table as built from extractions before ``cutoff``."""
    return latest_erp_lcs(erp_lcs.where(F.col("extracted_at") < F.to_timestamp_ntz(F.lit(cutoff))))


def sync_registered_lcs(target: DataFrame, advices: DataFrame, erp_lcs: DataFrame) -> DataFrame:
    """Add advised L/Cs missing from ``target`` that the ERP has; existing rows stay as they are."""
    cols = column_names(REGISTERED_LCS)
    candidates = advices.select("lc_no").distinct().join(target.select("lc_no"), "lc_no", "left_anti")
    found = latest_erp_lcs(erp_lcs.join(candidates, "lc_no", "left_semi"))
    return target.select(*cols).unionByName(found.select(*cols))


def refresh_registered_lcs(target: DataFrame, lc_nos: DataFrame, erp_lcs: DataFrame) -> DataFrame:
    """Add or replace the named L/Cs from their latest extraction; absent ones leave the target as is."""
    fresh = latest_erp_lcs(erp_lcs.join(lc_nos.select("lc_no").distinct(), "lc_no", "left_semi"))
    return upsert(target.select(*column_names(REGISTERED_LCS)), fresh, "lc_no")


def audit_registrations(advices: DataFrame, registered_lcs: DataFrame) -> DataFrame:
    """Registered L/Cs that differ from their latest advice in currency, amount, a date or the partial-shipment rule.

    A null differs from any value but not from another null. L/Cs found on one side only are left out.
    """
    compared = ["currency", "amount", "open_date", "delivery_date", "expiry_date", "partial_prohibited"]
    versions = advices.where(F.col("lc_no").isNotNull()).withColumn("partial_prohibited", partial_prohibited("partial_code"))
    latest = latest_per_key(versions.select("lc_no", "doc_no", "notification_date", *compared), "lc_no", ["notification_date", "doc_no"])
    advised = latest.select("lc_no", F.col("doc_no").alias("advice_doc_no"), *[F.col(c).alias(f"advised_{c}") for c in compared])
    registered = registered_lcs.select("lc_no", *[F.col(c).alias(f"registered_{c}") for c in compared])
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"advised_{c}").eqNullSafe(F.col(f"registered_{c}"))
    pairs = [f"{side}_{c}" for c in compared for side in ("advised", "registered")]
    return advised.join(registered, "lc_no").where(differs).select("lc_no", "advice_doc_no", *pairs)


def registration_backlog(unregistered: DataFrame, advices: DataFrame, counterparties: DataFrame, requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Advised L/Cs that still have to be registered: what is missing for it, and how many invoices wait.

    Only the latest advice of an L/C is registered. Expired L/Cs stay in the list.
    """
    last = last_advices(advices, "applicant_name", "expiry_date", "applicant_biz_no")
    ports = latest_requests(requests).select("doc_no", F.when(_first_pair_ok(), "OK").otherwise("INVALID").alias("ports"))
    buyers = counterparties.select(F.col("biz_no").alias("applicant_biz_no"), F.when(F.col("applicant_code").isNull(), "NO_CODE").otherwise("OK").alias("buyer"))
    waiting = invoices.where("lc_no is not null").groupBy("lc_no").agg(F.count(F.lit(1)).alias("invoices"))
    rows = unregistered.select("lc_no").join(last, "lc_no").join(ports, "doc_no", "left").join(buyers, "applicant_biz_no", "left").join(waiting, "lc_no", "left")
    port_problem, buyer_problem = (F.nullif(F.coalesce(c, F.lit("MISSING")), F.lit("OK")) for c in ("ports", "buyer"))
    return rows.select(
        "lc_no", "doc_no", "applicant_name", "expiry_date", port_problem.alias("port_problem"), buyer_problem.alias("buyer_problem"),
        (port_problem.isNull() & buyer_problem.isNull()).alias("ready"), F.coalesce("invoices", F.lit(0)).alias("invoices"),
    )


def new_document_types(messages: DataFrame, advices: DataFrame) -> DataFrame:
    """Kinds of required documents that have no label yet, with the advices and L/Cs that ask for them.

    ``advices`` are the stored ones with the ``message_seq`` they came from; only their messages are read again.
    """
    stored = advices.select("message_seq", "doc_no", "lc_no", "notification_date")
    kinds = extract_fields(F.col("xml"), (XmlField("kinds", ("RequiredDocuments",), "names"),))
    found = spread_for_parsing(messages.join(stored.select("message_seq"), "message_seq", "left_semi").select("message_seq", "xml"))
    found = found.select("message_seq", kinds.alias("x")).select("message_seq", F.explode(F.split("x.kinds", " ")).alias("document_type"))
    labelled = F.greatest(*[F.contains(F.col("document_type"), F.lit(tag)) for tag, _ in DOCUMENT_LABELS])
    rows = found.where((F.col("document_type") != "") & ~labelled).distinct().join(stored, "message_seq")
    return rows.groupBy("document_type").agg(
        F.countDistinct("doc_no").alias("advices"),
        F.countDistinct("lc_no").alias("lcs"),
        F.min("notification_date").alias("first_notified"),
        F.max("notification_date").alias("last_notified"),
    )
