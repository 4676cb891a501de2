"""Approximate answers stay within their stated error; the risk model beats chance on held-out rows."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans import risk
from lcdesk.plans.followup import month_ends_before
from tests import xml_reference as X
from tests.conftest import data_root


def test_distinct_invoices_by_sender_within_five_percent(spark):
    root = f"{data_root()}/sf0.01"
    m = pd.read_parquet(f"{root}/edi_messages.parquet")
    sel = m[(m.company == "KR10") & (m.msg_type == "LOCRCT") & (m.state == "NORMAL")].drop_duplicates("message_seq")
    exact = {}
    from xml.dom import minidom

    for row in sel.itertuples(index=False):
        try:
            doc = minidom.parseString(row.xml.encode("utf-8"))
        except Exception:
            continue
        hits = X._all(doc, "TaxInvoiceIdentifier")
        text = X._text(hits[0]) if len(hits) == 1 else "".join(X._text(h) + " " for h in hits)
        exact.setdefault(row.sender_id, set())
        if text != "":
            exact[row.sender_id].add(text)
    got = {r["sender_id"]: r["approx_invoices"] for r in jobs.approx_distinct_invoices_by_sender(spark, root).collect()}
    assert set(got) == set(exact)
    for sender, ids in exact.items():
        assert abs(got[sender] - len(ids)) <= 0.05 * len(ids), sender


def test_quantiles_within_rank_error(spark):
    root = f"{data_root()}/sf0.01"
    inv = jobs.invoices(jobs.Inputs(spark, root))
    amounts = {}
    for r in inv.where(F.col("amount").isNotNull()).collect():
        amounts.setdefault(r["currency"], []).append(float(r["amount"]))
    for r in jobs.approx_amount_quantiles(spark, root).collect():
        vals = sorted(amounts[r["currency"]])
        n = len(vals)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r["currency"], q)


AS_OF = dt.date(2024, 10, 31)


def made_up_invoices(spark, seen_on, count):
    """Open invoices made up for the test, as seen on a date, and which of them turn out late: those with slow or wrong receipts."""
    rng = random.Random(seen_on.toordinal())
    rows, late = [], {}
    for n in range(count):
        lag, match = rng.randrange(0, 20), rng.random() < 0.6
        number = f"{seen_on}-{n}"
        late[number] = (lag > 9 or (not match and rng.random() < 0.7)) != (rng.random() < 0.1)
        rows.append((number, f"L{n % 7}", 1000.0 + 10 * n, seen_on - dt.timedelta(days=20), seen_on - dt.timedelta(days=20 - lag), match))
    df = spark.createDataFrame(rows, "invoice_no string, lc_no string, amt double, invoice_issue_date date, receipt_issue_date date, amount_match boolean")
    yes = {c: F.lit(True) for c in ("receipt_issued", "date_match", "currency_match", "invoice_no_match")}
    return df.withColumns(
        {
            **yes,
            "receipt_on_weekend": F.lit(False),
            "status": F.lit("NEGOTIATE_BY_DUE_DATE"),
            "negotiation_date": F.lit(None).cast("date"),
            "due_date": F.lit(seen_on + dt.timedelta(days=5)),
            "lc_expiry_date": F.lit(seen_on + dt.timedelta(days=60)),
            "invoice_currency": F.lit("KRW"),
            "invoice_amount": F.col("amt").cast("decimal(18,2)"),
        }
    ).drop("amt"), late


def test_risk_model_beats_chance_on_held_out_invoices(spark):
    lcs = spark.createDataFrame([(f"L{n}", f"A{n}") for n in range(7)], "lc_no string, applicant_code string")
    before = dt.date(2024, 6, 30)
    then, late_then = made_up_invoices(spark, before, 500)
    now, late_now = made_up_invoices(spark, AS_OF, 200)
    in_time = F.col("invoice_no").isin([number for number, late in late_then.items() if not late])
    settled = then.withColumn("negotiation_date", F.when(in_time, F.col("due_date")))
    past = risk.observed(then, lcs, F.lit(before))

    def scores(recon):
        return {r["invoice_no"]: r["risk_score"] for r in risk.late_negotiation_risk(recon, past, lcs, str(AS_OF)).collect()}

    got = scores(settled.unionByName(now))
    assert set(got) == set(late_now)
    ranks = pd.Series(got).rank()
    late = pd.Series(late_now)[ranks.index]
    auc = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    assert auc > 0.75
    # What arrived after an invoice was observed cannot give its outcome away.
    belated = settled.withColumns({"amount_match": in_time, "receipt_issued": in_time, "receipt_issue_date": F.col("due_date")})
    again = scores(belated.unionByName(now))
    assert all(abs(again[number] - score) < 1e-6 for number, score in got.items())


def test_buyers_are_judged_by_what_was_known_then(spark):
    lcs = spark.createDataFrame([("L0", "A0")], "lc_no string, applicant_code string")
    one = made_up_invoices(spark, dt.date(2024, 6, 30), 1)[0]
    seen = [risk.observed(one, lcs, F.lit(dt.date(2024, 6, 30)))]
    # At the end of July it was overdue, and another invoice of the buyer was open.
    july = dt.date(2024, 7, 31)
    seen += [risk.observed(df, lcs, F.lit(july)) for df in (one, made_up_invoices(spark, july, 1)[0])]
    rows = risk.open_invoices(seen[0].unionByName(seen[1]).unionByName(seen[2]), 0.5).collect()
    assert {r["seen_on"].month: round(r["buyer_late_rate"], 6) for r in rows} == {6: 0.5, 7: round(6 / 11, 6)}


def test_month_ends_before_a_date():
    assert month_ends_before("2024-03-31", 3) == [dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert len(month_ends_before("2024-01-01")) == 12


def test_risk_scores_open_invoices_only(spark):
    root = f"{data_root()}/sf0.01"
    out = jobs.late_negotiation_risk(spark, root)
    rows = out.collect()
    assert rows and all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    assert all(r["status"] != "NEGOTIATED" for r in rows)
    assert out.count() == out.select("invoice_no").distinct().count()


def test_risk_handles_rows_with_nulls(spark):
    root = f"{data_root()}/odd"
    out = jobs.late_negotiation_risk(spark, root).collect()
    assert all(r["risk_score"] is not None and 0.0 <= r["risk_score"] <= 1.0 for r in out)
