import datetime as dt
from decimal import Decimal

from lcdesk.plans import reconcile as R
from lcdesk.schemas import INVOICES, NEGOTIATIONS, RECEIPTS, REGISTERED_LCS

AS_OF = "2024-03-08"
D = dt.date.fromisoformat


def _lc(lc_no, expiry, amount="1000.00"):
    return (lc_no, "KRW", Decimal(amount), None, "A1", "Z030", "30", "CPT", D("2024-01-01"), D("2024-02-01"),
            None if expiry is None else D(expiry), False)


# (case, L/C expiry, receipt date, negotiation date, due date, status)
CASES = [
    ("normal", "2024-03-31", "2024-03-04", None, "2024-03-11", "NEGOTIATE_BY_DUE_DATE"),
    ("negotiated beats expired", "2024-03-01", "2024-02-26", "2024-02-28", "2024-03-01", "NEGOTIATED"),
    ("expired yesterday", "2024-03-07", "2024-03-04", None, "2024-03-07", "LC_EXPIRED"),
    ("expires today", "2024-03-08", "2024-03-04", None, "2024-03-08", "NEGOTIATE_BY_DUE_DATE"),
    ("no L/C", None, "2024-03-04", None, None, "LC_EXPIRED"),
    ("no receipt", "2024-03-31", None, None, "2024-03-31", "RECEIPT_MISSING"),
    ("receipt today", "2024-03-31", "2024-03-08", None, "2024-03-15", "NEGOTIATE_BY_DUE_DATE"),
    ("receipt in the future", "2024-03-31", "2024-03-11", None, "2024-03-18", "RECEIPT_FUTURE_DATED"),
    ("deadline today", "2024-03-31", "2024-03-01", None, "2024-03-08", "RECEIPT_STALE"),
    ("saturday receipt", "2024-03-31", "2024-03-02", None, "2024-03-08", "RECEIPT_STALE"),
]


def _frames(spark, cases):
    inv, rct, lcs, neg = [], [], [], []
    for i, (_, expiry, rdate, ndate, _, _) in enumerate(cases):
        no = f"TI{i:04d}"
        lc = f"LC{i:04d}"
        inv.append((no, D("2024-02-20"), "KRW", Decimal("100.00"), f"B{i:04d}", lc))
        if expiry is not None:
            lcs.append(_lc(lc, expiry))
        if rdate is not None:
            rct.append((f"RC{i:04d}", lc, no, D(rdate), D("2024-02-20"), Decimal("100.00"), "KRW", ""))
        if ndate is not None:
            neg.append((f"B{i:04d}", D(ndate)))
    return (
        spark.createDataFrame(inv, INVOICES),
        spark.createDataFrame(rct, RECEIPTS),
        spark.createDataFrame(lcs, REGISTERED_LCS),
        spark.createDataFrame(neg, NEGOTIATIONS),
    )


def test_status_and_due_date_cases(spark):
    recon = R.reconcile(*_frames(spark, CASES), AS_OF)
    got = {r["invoice_no"]: r for r in recon.collect()}
    for i, (case, expiry, rdate, ndate, due, status) in enumerate(CASES):
        row = got[f"TI{i:04d}"]
        assert row["status"] == status, case
        assert row["due_date"] == (None if due is None else D(due)), case
        assert row["lc_missing"] == (expiry is None), case
        assert row["receipt_issued"] == (rdate is not None), case
    assert got["TI0009"]["receipt_on_weekend"] is True
    assert got["TI0000"]["receipt_on_weekend"] is False
    assert recon.columns == R.RECONCILIATION_COLUMNS


def test_checks_are_false_without_receipt(spark):
    recon = R.reconcile(*_frames(spark, [CASES[5]]), AS_OF).first()
    assert not any(recon[c] for c in ("date_match", "currency_match", "amount_match", "invoice_no_match"))
    assert recon["receipt_on_weekend"] is False


def test_highest_document_number_wins_over_later_date(spark):
    rct = spark.createDataFrame(
        [
            ("RC2", "LC1", "TI1", D("2024-03-01"), D("2024-03-01"), Decimal("1.00"), "KRW", "older date"),
            ("RC1", "LC1", "TI1", D("2024-03-05"), D("2024-03-05"), Decimal("1.00"), "KRW", "newer date"),
            ("RC3", "LC1", "", D("2024-03-05"), D("2024-03-05"), Decimal("1.00"), "KRW", ""),
        ],
        RECEIPTS,
    )
    got = {r["invoice_no"]: r["doc_no"] for r in R.latest_receipts(rct).collect()}
    assert got == {"TI1": "RC2", "": "RC3"}


def test_one_row_per_invoice_even_with_repeated_keys(spark):
    inv, rct, lcs, neg = _frames(spark, CASES)
    recon = R.reconcile(inv, rct.unionByName(rct), lcs.unionByName(lcs), neg.unionByName(neg), AS_OF)
    assert recon.count() == len(CASES)
    assert recon.select("invoice_no").distinct().count() == len(CASES)


def test_balances(spark):
    inv = spark.createDataFrame(
        [
            ("TI1", D("2024-02-01"), "KRW", Decimal("400.00"), "B1", "LC1"),
            ("TI2", D("2024-02-01"), "KRW", Decimal("50.00"), "B2", "LC1"),
            ("TI3", D("2024-02-01"), "KRW", Decimal("70.00"), "B3", "LC1"),
        ],
        INVOICES,
    )
    rct = spark.createDataFrame(
        [
            ("RC1", "LC1", "TI1", D("2024-02-02"), D("2024-02-01"), Decimal("390.00"), "KRW", ""),
            ("RC3", "LC1", "TI3", D("2024-02-02"), D("2024-02-01"), Decimal("70.00"), "KRW", ""),
        ],
        RECEIPTS,
    )
    lcs = spark.createDataFrame([_lc("LC1", "2024-12-31"), _lc("LC2", "2024-12-31", "5.00")], REGISTERED_LCS)
    # TI1 and TI2 negotiated (TI2 without a receipt); TI3 not negotiated.
    neg = spark.createDataFrame([("B1", D("2024-02-05")), ("B2", D("2024-02-05"))], NEGOTIATIONS)
    recon = R.reconcile(inv, rct, lcs, neg, AS_OF)
    bal = {r["lc_no"]: r for r in R.lc_balances(lcs, recon).collect()}
    assert bal["LC1"]["negotiated_amount"] == Decimal("390.00")
    assert bal["LC1"]["outstanding_amount"] == Decimal("610.00")
    assert bal["LC2"]["negotiated_amount"] == Decimal("0.00")
    for r in bal.values():
        assert r["opened_amount"] == r["negotiated_amount"] + r["outstanding_amount"]


def test_status_text_is_optional(spark):
    frames = _frames(spark, CASES[:2])
    plain = R.reconcile(*frames, AS_OF)
    labelled = R.reconcile(*frames, AS_OF, with_label=True)
    assert plain.columns == R.RECONCILIATION_COLUMNS
    assert labelled.columns == R.RECONCILIATION_COLUMNS + ["status_text"]
    texts = {r["status"]: r["status_text"] for r in labelled.collect()}
    assert texts == {s: R.STATUS_LABELS[s] for s in texts}


def _receipt(doc, lc, inv, day):
    return (doc, lc, inv, D(day), D(day), Decimal("1.00"), "KRW", "")


def test_deleting_the_current_receipt_makes_the_previous_one_current(spark):
    from lcdesk.operators.keyed import apply_deletions
    from lcdesk.schemas import DOC_DELETIONS

    rows = spark.createDataFrame(
        [
            ("RC1", "LC1", "TI1", D("2024-10-01"), D("2024-10-01"), Decimal("1.00"), "KRW", "", dt.datetime(2024, 10, 1)),
            ("RC2", "LC1", "TI1", D("2024-10-02"), D("2024-10-02"), Decimal("1.00"), "KRW", "", dt.datetime(2024, 10, 2)),
        ],
        "doc_no string, lc_no string, invoice_no string, issue_date date, acceptance_date date, "
        "amount decimal(18,2), currency string, remarks string, received_at timestamp_ntz",
    )
    dels = spark.createDataFrame([(1, "RECEIPT", "RC2", dt.datetime(2024, 10, 3))], DOC_DELETIONS)
    kept = apply_deletions(rows, "doc_no", "received_at", dels, "RECEIPT").drop("received_at")
    assert [r["doc_no"] for r in R.latest_receipts(kept).collect()] == ["RC1"]
    early = spark.createDataFrame([(1, "RECEIPT", "RC2", dt.datetime(2024, 10, 1, 12))], DOC_DELETIONS)
    kept = apply_deletions(rows, "doc_no", "received_at", early, "RECEIPT").drop("received_at")
    assert [r["doc_no"] for r in R.latest_receipts(kept).collect()] == ["RC2"]
