import datetime as dt
from decimal import Decimal

from lcdesk.plans.stores import parse_receipt_messages
from lcdesk.schemas import EDI_MESSAGES
from lcdesk.sources.xml_documents import RECEIPT_FIELDS, XmlField, extract_document, extract_fields

# A receipt made up for the tests; tag names follow the message layout.
RECEIPT = """<?xml version="1.0" encoding="UTF-8"?>
<Receipt>
  <IssueIdentifier>RC00000000091</IssueIdentifier>
  <DocumentReferenceIdentifier>LC0000000001</DocumentReferenceIdentifier>
  <TaxInvoiceIdentifier>TI0000000009</TaxInvoiceIdentifier>
  <IssueDate>240304</IssueDate>
  <AcceptanceDate>240301</AcceptanceDate>
  <AcceptanceAmount><AmountBasisAmount currency="USD">1200.50</AmountBasisAmount></AcceptanceAmount>
  <AdditionalConditionsDescriptionText>first</AdditionalConditionsDescriptionText>
  <AdditionalConditionsDescriptionText>second &amp; last</AdditionalConditionsDescriptionText>
</Receipt>"""

PREFIXED = (
    RECEIPT.replace("<Receipt>", '<r:Receipt xmlns:r="urn:example:test">')
    .replace("</Receipt>", "</r:Receipt>")
    .replace("<", "<r:")
    .replace("<r:/", "</r:")
    .replace("<r:?xml", "<?xml")
    .replace("<r:r:", "<r:")
    .replace("</r:r:", "</r:")
)


def _values(xml):
    out = extract_document(xml, RECEIPT_FIELDS)
    return out[0], dict(zip([f.name for f in RECEIPT_FIELDS], out[1:]))


def test_receipt_fields():
    ok, v = _values(RECEIPT)
    assert ok
    assert v["doc_no"] == "RC00000000091"
    assert v["amount"] == "1200.50" and v["currency"] == "USD"
    assert v["remarks"] == "first second & last "
    assert v["issue_date"] == "240304"


def test_prefixed_tags_give_the_same_row():
    assert "r:IssueIdentifier" in PREFIXED
    assert _values(PREFIXED) == _values(RECEIPT)


def test_malformed_documents():
    for bad in (
        RECEIPT.replace("</IssueDate>", ""),  # unclosed tag
        RECEIPT + "\nEND OF MESSAGE",  # text after the root
        RECEIPT + "</Receipt>",  # doubled closing root tag
        RECEIPT[: len(RECEIPT) // 2],  # truncated
        None,
    ):
        ok, v = _values(bad)
        assert not ok
        assert all(x is None for x in v.values())


def test_missing_and_optional_fields():
    no_amount = RECEIPT.replace(
        '<AcceptanceAmount><AmountBasisAmount currency="USD">1200.50</AmountBasisAmount></AcceptanceAmount>', ""
    )
    ok, v = _values(no_amount)
    assert ok and v["amount"] is None and v["currency"] is None
    ok, v = _values(RECEIPT.replace("<TaxInvoiceIdentifier>TI0000000009</TaxInvoiceIdentifier>", ""))
    assert ok and v["invoice_no"] == ""


def test_listing_in_document_order():
    fields = (XmlField("docs", ("RequiredDocuments",), "listing"),)
    xml = "<A><RequiredDocuments><TaxInvoiceCopyNumber>1</TaxInvoiceCopyNumber><Other>2</Other></RequiredDocuments></A>"
    assert extract_document(xml, fields) == [True, "TaxInvoiceCopyNumber(1) Other(2) "]


def test_reject_reasons(spark):
    rows = [
        (1, RECEIPT),
        (2, RECEIPT + "x"),
        (3, RECEIPT.replace("<IssueDate>240304</IssueDate>", "")),
        (4, RECEIPT.replace("240304", "240230")),
        (5, RECEIPT.replace("1200.50", "12OO")),
    ]
    data = [
        (seq, "KR10", "LOCRCT", "S1", "R1", dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, 9), "NORMAL", "f", xml)
        for seq, xml in rows
    ]
    parsed = parse_receipt_messages(spark.createDataFrame(data, EDI_MESSAGES)).collect()
    got = {r["message_seq"]: r["reason"] for r in parsed}
    assert got == {1: None, 2: "MALFORMED", 3: "MISSING", 4: "BAD_VALUE", 5: "BAD_VALUE"}
    ok = [r for r in parsed if r["message_seq"] == 1][0]
    assert ok["amount"] == Decimal("1200.50") and ok["issue_date"] == dt.date(2024, 3, 4)


def test_read_xml_files(spark, scratch_dir):
    from pyspark.sql import functions as F

    from lcdesk.sources.xml_documents import read_xml_documents

    for i, text in enumerate([RECEIPT, PREFIXED, RECEIPT + "junk"]):
        with open(f"{scratch_dir}/doc{i}.xml", "w", encoding="utf-8") as fh:
            fh.write(text)
    docs = read_xml_documents(spark, scratch_dir)
    rows = docs.select("file_path", extract_fields(F.col("xml"), RECEIPT_FIELDS).alias("x")).collect()
    got = {r["file_path"].rsplit("/", 1)[-1]: (r["x"]["well_formed"], r["x"]["remarks"]) for r in rows}
    assert got == {
        "doc0.xml": (True, "first second & last "),
        "doc1.xml": (True, "first second & last "),
        "doc2.xml": (False, None),
    }


def test_documents_are_spread_for_parsing_only_on_request(spark):
    from lcdesk.sources.xml_documents import PARSE_PARTITIONS_CONF, spread_for_parsing

    docs = spark.range(100).coalesce(1)
    assert spread_for_parsing(docs) is docs
    spark.conf.set(PARSE_PARTITIONS_CONF, "5")
    try:
        assert spread_for_parsing(docs).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARSE_PARTITIONS_CONF)
