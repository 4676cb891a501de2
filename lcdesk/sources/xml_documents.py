"""Spec-driven extraction of fields from a column of XML documents.

Each document is parsed exactly once, by the standard library's expat-based
parser, inside an Arrow-batched pandas UDF. The same pass decides whether the
document is well-formed: Spark's ``xpath_*`` functions would parse the text
once per field and fail the whole job on the first malformed document, and
``from_xml`` does not notice text after the root element. Only the structure
is read here; typing (dates, amounts) happens afterwards in Spark expressions.

Elements are matched by local name at any depth, so namespace prefixes are
ignored. A field is located in one of four ways:

``text``
    every element with the tag; one match gives its text, otherwise each
    match's text followed by one space (no match gives ``''``).
``path``
    the first element with the first tag, then its first descendant with
    each following tag in turn.
``attribute``
    an attribute (by local name) of the element a ``path`` reaches.
``listing``
    every descendant of the first element with the tag, in document order,
    rendered as ``name(text)`` plus a space.

The text of an element is all text inside it, entities decoded, untrimmed.
A ``required`` field that cannot be located comes back null; optional ones
come back as ``''``.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

WELL_FORMED = "well_formed"
PARSE_PARTITIONS_CONF = "spark.lcdesk.parsePartitions"


@dataclass(frozen=True)
class XmlField:
    name: str
    tags: tuple[str, ...]
    kind: str = "text"
    attribute: str | None = None
    required: bool = False

    def __post_init__(self):
        if self.kind not in ("text", "path", "attribute", "listing", "names"):
            raise ValueError(f"unknown locator kind {self.kind!r}")
        if self.kind == "attribute" and not self.attribute:
            raise ValueError("an attribute locator needs an attribute name")


def _local(tag) -> str:
    if not isinstance(tag, str):
        return ""
    return tag.rsplit("}", 1)[-1]


def _text(el) -> str:
    return "".join(el.itertext())


def _first_descendant(el, tag):
    for d in el.iter():
        if d is not el and _local(d.tag) == tag:
            return d
    return None


def _walk(index, tags):
    found = index.get(tags[0])
    if not found:
        return None
    el = found[0]
    for tag in tags[1:]:
        el = _first_descendant(el, tag)
        if el is None:
            return None
    return el


def extract_document(xml: str | None, fields: tuple[XmlField, ...]) -> list:
    """Parse one document; return ``[well_formed, value, ...]`` in field order."""
    if xml is None:
        return [False] + [None] * len(fields)
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except (ET.ParseError, ValueError):
        return [False] + [None] * len(fields)
    index: dict[str, list] = {}
    for el in root.iter():
        index.setdefault(_local(el.tag), []).append(el)
    out: list = [True]
    for f in fields:
        value: str | None
        if f.kind == "text":
            matches = index.get(f.tags[0], [])
            if len(matches) == 1:
                value = _text(matches[0])
            elif not matches:
                value = None if f.required else ""
            else:
                value = "".join(_text(m) + " " for m in matches)
        elif f.kind in ("listing", "names"):
            found = index.get(f.tags[0])
            if not found:
                value = None if f.required else ""
            else:
                below = [d for d in found[0].iter() if d is not found[0]]
                if f.kind == "names":
                    value = " ".join(_local(d.tag) for d in below)
                else:
                    value = "".join(f"{_local(d.tag)}({_text(d)}) " for d in below)
        else:
            el = _walk(index, f.tags)
            if el is None:
                value = None if f.required else ""
            elif f.kind == "path":
                value = _text(el)
            else:
                value = None
                for k, v in el.attrib.items():
                    if _local(k) == f.attribute:
                        value = v
                        break
                if value is None and not f.required:
                    value = ""
        out.append(value)
    return out


def extracted_schema(fields: tuple[XmlField, ...]) -> StructType:
    return StructType(
        [StructField(WELL_FORMED, BooleanType(), False)]
        + [StructField(f.name, StringType(), True) for f in fields]
    )


def extract_fields(xml: Column, fields: tuple[XmlField, ...]) -> Column:
    """Struct column with ``well_formed`` and one string per field."""
    fields = tuple(fields)
    schema = extracted_schema(fields)
    names = [f.name for f in schema.fields]

    @pandas_udf(schema)
    def _extract(docs: pd.Series) -> pd.DataFrame:
        rows = [extract_document(d, fields) for d in docs]
        return pd.DataFrame(rows, columns=names)

    # Marked non-deterministic so that the optimizer never copies the call
    # into a pushed-down filter: each document is then parsed exactly once.
    return _extract.asNondeterministic()(xml)


def extract_by_kind(xml: Column, kind: Column, specs: Mapping[str, tuple[XmlField, ...]]) -> Column:
    """:func:`extract_fields` for documents of several kinds in one column.

    Each document is searched for the fields of its own kind. The struct holds the fields of all kinds; those that a kind lacks are null.
    """
    names = list(dict.fromkeys(f.name for fields in specs.values() for f in fields))
    schema = StructType([StructField(WELL_FORMED, BooleanType(), False)] + [StructField(n, StringType(), True) for n in names])

    @pandas_udf(schema)
    def _extract(docs: pd.Series, kinds: pd.Series) -> pd.DataFrame:
        rows = []
        for doc, of in zip(docs, kinds):
            well_formed, *values = extract_document(doc, specs[of])
            found = dict(zip((f.name for f in specs[of]), values))
            rows.append([well_formed, *[found.get(n) for n in names]])
        return pd.DataFrame(rows, columns=schema.names)

    return _extract.asNondeterministic()(xml, kind)


def read_xml_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per XML file under ``path``: ``file_path`` and the whole UTF-8 text as ``xml``.

    For documents delivered as files rather than as rows of a message table;
    the result feeds :func:`extract_fields` like the ``xml`` column does.
    """
    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("xml"))
    )


def spread_for_parsing(docs: DataFrame) -> DataFrame:
    """Deal the documents round-robin to as many partitions as ``spark.lcdesk.parsePartitions`` says.

    Without the setting, documents are parsed in the partitions they are read
    in, with no shuffle. That suits tables of many files. Set it where the inbox
    arrives as one large file with few row groups, which would otherwise be
    parsed by a few tasks. Streams are left alone.
    """
    partitions = docs.sparkSession.conf.get(PARSE_PARTITIONS_CONF, None)
    if docs.isStreaming or not partitions:
        return docs
    return docs.repartition(int(partitions))


# Field locators of an L/C advice (LOCADV).
ADVICE_FIELDS: tuple[XmlField, ...] = (
    XmlField("doc_no", ("LocalLetterOfCreditApplicationIdentifier",)),
    XmlField("issuing_bank_code", ("IssuingBank", "Organization", "OrganizationIdentifier"), "path", required=True),
    XmlField("issuing_bank", ("IssuingBank", "Organization", "OrganizationName"), "path", required=True),
    XmlField("lc_no", ("LocalLetterOfCreditIdentifier",)),
    XmlField("applicant_name", ("ApplicantParty", "Organization", "OrganizationName"), "path", required=True),
    XmlField("applicant_ceo", ("ApplicantParty", "Organization", "OrganizationCEOName"), "path", required=True),
    XmlField("applicant_biz_no", ("ApplicantParty", "Organization", "OrganizationIdentifier"), "path", required=True),
    XmlField("beneficiary", ("BeneficiaryParty", "Organization", "OrganizationName"), "path", required=True),
    XmlField("open_date", ("LocalLetterOfCreditIssueDate",), required=True),
    XmlField("notification_date", ("NotificationDate",), required=True),
    XmlField("delivery_date", ("DeliveryPromisedDateTime",), required=True),
    XmlField("expiry_date", ("LocalLetterOfCreditEffectiveDate",), required=True),
    XmlField("presentation_period", ("DocumentPresentationPeriodDate",)),
    XmlField("partial_code", ("TransportPartialShipmentMethodCode",)),
    XmlField("goods_description", ("SupplyGoodsDescriptionText",)),
    XmlField("open_sequence", ("LocalLetterOfCreditOpenDegreeNumber",)),
    XmlField("amount", ("LocalLetterOfCreditOpenAmount", "AmountConvertedAmount"), "path", required=True),
    XmlField("currency", ("LocalLetterOfCreditOpenAmount", "AmountConvertedAmount"), "attribute", "currency", required=True),
    XmlField("required_documents", ("RequiredDocuments",), "listing", required=True),
    XmlField("remarks", ("AdditionalInformationDescriptionText",)),
)

# Field locators of a goods receipt (LOCRCT).
RECEIPT_FIELDS: tuple[XmlField, ...] = (
    XmlField("doc_no", ("IssueIdentifier",)),
    XmlField("lc_no", ("DocumentReferenceIdentifier",)),
    XmlField("invoice_no", ("TaxInvoiceIdentifier",)),
    XmlField("issue_date", ("IssueDate",), required=True),
    XmlField("acceptance_date", ("AcceptanceDate",), required=True),
    XmlField("amount", ("AcceptanceAmount", "AmountBasisAmount"), "path", required=True),
    XmlField("currency", ("AcceptanceAmount", "AmountBasisAmount"), "attribute", "currency", required=True),
    XmlField("remarks", ("AdditionalConditionsDescriptionText",)),
)
