"""A plain-Python reading of the advice and receipt stores, used to check the Spark jobs.

Written independently of the library: DOM parsing with ``xml.dom.minidom``,
typing with ``datetime.strptime`` and ``Decimal``, and pandas for the
per-key picks. It is meant for the small sample tables only.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom

import pandas as pd

LABELS = [
    ("ReceiptTestimonyCopyNumber", "물품수령증 사본"),
    ("TaxInvoiceCopyNumber", "세금계산서 사본"),
    ("LocalLetterOfCreditCopyNumber", "내국신용장 사본"),
    ("OfferSheetCopyNumber", "물품매도확약서 사본"),
]

ADVICE_SPEC = [
    ("doc_no", "text", ["LocalLetterOfCreditApplicationIdentifier"]),
    ("issuing_bank_code", "path", ["IssuingBank", "Organization", "OrganizationIdentifier"]),
    ("issuing_bank", "path", ["IssuingBank", "Organization", "OrganizationName"]),
    ("lc_no", "text", ["LocalLetterOfCreditIdentifier"]),
    ("applicant_name", "path", ["ApplicantParty", "Organization", "OrganizationName"]),
    ("applicant_ceo", "path", ["ApplicantParty", "Organization", "OrganizationCEOName"]),
    ("applicant_biz_no", "path", ["ApplicantParty", "Organization", "OrganizationIdentifier"]),
    ("beneficiary", "path", ["BeneficiaryParty", "Organization", "OrganizationName"]),
    ("open_date", "date", ["LocalLetterOfCreditIssueDate"]),
    ("notification_date", "date", ["NotificationDate"]),
    ("delivery_date", "date", ["DeliveryPromisedDateTime"]),
    ("expiry_date", "date", ["LocalLetterOfCreditEffectiveDate"]),
    ("presentation_period", "text", ["DocumentPresentationPeriodDate"]),
    ("partial_code", "text", ["TransportPartialShipmentMethodCode"]),
    ("goods_description", "text", ["SupplyGoodsDescriptionText"]),
    ("open_sequence", "text", ["LocalLetterOfCreditOpenDegreeNumber"]),
    ("amount", "amount", ["LocalLetterOfCreditOpenAmount", "AmountConvertedAmount"]),
    ("currency", "currency", ["LocalLetterOfCreditOpenAmount", "AmountConvertedAmount"]),
    ("required_documents", "listing", ["RequiredDocuments"]),
    ("remarks", "text", ["AdditionalInformationDescriptionText"]),
]

RECEIPT_SPEC = [
    ("doc_no", "text", ["IssueIdentifier"]),
    ("lc_no", "text", ["DocumentReferenceIdentifier"]),
    ("invoice_no", "text", ["TaxInvoiceIdentifier"]),
    ("issue_date", "date", ["IssueDate"]),
    ("acceptance_date", "date", ["AcceptanceDate"]),
    ("amount", "amount", ["AcceptanceAmount", "AmountBasisAmount"]),
    ("currency", "currency", ["AcceptanceAmount", "AmountBasisAmount"]),
    ("remarks", "text", ["AdditionalConditionsDescriptionText"]),
]


class Rejected(Exception):
    def __init__(self, reason):
        self.reason = reason


def _text(node) -> str:
    out = []
    for child in node.childNodes:
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            out.append(child.data)
        elif child.nodeType == child.ELEMENT_NODE:
            out.append(_text(child))
    return "".join(out)


def _all(node, tag):
    return list(node.getElementsByTagNameNS("*", tag))


def _yymmdd(s: str):
    if not re.fullmatch(r"[0-9]{6}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%y%m%d").date()
    except ValueError:
        return None


def _money(s: str):
    try:
        v = Decimal(s.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def parse(xml: str, spec):
    """Typed row of one document, or raise ``Rejected``."""
    try:
        doc = minidom.parseString(xml.encode("utf-8"))
    except Exception:
        raise Rejected("MALFORMED")
    raw, missing = {}, False
    for name, kind, tags in spec:
        if kind in ("text", "date"):
            hits = _all(doc, tags[0])
            if kind == "date" and not hits:
                missing = True
                continue
            raw[name] = _text(hits[0]) if len(hits) == 1 else "".join(_text(h) + " " for h in hits)
        elif kind == "listing":
            hits = _all(doc, tags[0])
            if not hits:
                missing = True
                continue
            raw[name] = "".join(f"{d.localName}({_text(d)}) " for d in _all(hits[0], "*"))
        else:
            hits = _all(doc, tags[0])
            el = hits[0] if hits else None
            for t in tags[1:]:
                if el is None:
                    break
                found = _all(el, t)
                el = found[0] if found else None
            if el is None:
                missing = True
                continue
            if kind == "currency":
                vals = [a.value for a in el.attributes.values() if (a.localName or a.name) == "currency"]
                if not vals:
                    missing = True
                    continue
                raw[name] = vals[0]
            else:
                raw[name] = _text(el)
    if missing:
        raise Rejected("MISSING")
    row = {}
    for name, kind, _ in spec:
        if kind == "date":
            row[name] = _yymmdd(raw[name])
            if row[name] is None:
                raise Rejected("BAD_VALUE")
        elif kind == "amount":
            row[name] = _money(raw[name])
            if row[name] is None:
                raise Rejected("BAD_VALUE")
        else:
            row[name] = raw[name]
    return row


def _translate(row):
    out = {}
    for k, v in row.items():
        if isinstance(v, str):
            for tag, label in LABELS:
                v = v.replace(tag, label)
        out[k] = v
    return out


def parse_messages(messages: pd.DataFrame, spec, labels: bool):
    """(accepted rows with message metadata, rejected rows) of the given messages."""
    ok, bad = [], []
    for m in messages.drop_duplicates("message_seq").itertuples(index=False):
        try:
            row = parse(m.xml, spec)
        except Rejected as r:
            bad.append({"message_seq": m.message_seq, "msg_type": m.msg_type, "sender_id": m.sender_id, "reason": r.reason})
            continue
        if labels:
            row = _translate(row)
        row.update(received_at=m.received_at, message_seq=m.message_seq)
        ok.append(row)
    cols = [s[0] for s in spec]
    accepted = pd.DataFrame(ok, columns=cols + ["received_at", "message_seq"])
    rejected = pd.DataFrame(bad, columns=["message_seq", "msg_type", "sender_id", "reason"])
    return accepted, rejected


def latest(accepted: pd.DataFrame) -> pd.DataFrame:
    s = accepted.sort_values(["doc_no", "received_at", "message_seq"])
    return s.groupby("doc_no", as_index=False).tail(1)


def known_senders(sender_map: pd.DataFrame, counterparties: pd.DataFrame) -> set:
    codes = set(counterparties["applicant_code"].dropna())
    return set(sender_map[sender_map["applicant_code"].isin(codes)]["sender_id"])


def advice_messages(m: pd.DataFrame) -> pd.DataFrame:
    return m[(m.company == "KR10") & (m.msg_type == "LOCADV") & (m.state == "NORMAL")]


def receipt_messages(m: pd.DataFrame, sender_map, counterparties) -> pd.DataFrame:
    sel = m[(m.company == "KR10") & (m.msg_type == "LOCRCT") & (m.state == "NORMAL")]
    return sel[sel.sender_id.isin(known_senders(sender_map, counterparties))]


def advice_store(m: pd.DataFrame) -> pd.DataFrame:
    acc, _ = parse_messages(advice_messages(m), ADVICE_SPEC, labels=True)
    return latest(acc)[[s[0] for s in ADVICE_SPEC]]


def receipt_store(m, sender_map, counterparties, deletions) -> pd.DataFrame:
    acc, _ = parse_messages(receipt_messages(m, sender_map, counterparties), RECEIPT_SPEC, labels=False)
    win = latest(acc)
    d = deletions[deletions.doc_kind.str.upper() == "RECEIPT"].groupby("doc_key")["requested_at"].max()
    deleted_at = win["doc_no"].map(d)
    keep = deleted_at.isna() | (deleted_at < win["received_at"])
    return win[keep][[s[0] for s in RECEIPT_SPEC]]


def quarantine(m, sender_map, counterparties) -> pd.DataFrame:
    _, a = parse_messages(advice_messages(m), ADVICE_SPEC, labels=False)
    _, r = parse_messages(receipt_messages(m, sender_map, counterparties), RECEIPT_SPEC, labels=False)
    return pd.concat([a, r]).drop_duplicates("message_seq")
