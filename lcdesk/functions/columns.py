"""Column expressions used by every job.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lcdesk.schemas import MONEY

# Tag-to-label replacements applied to advice text, in this order.
DOCUMENT_LABELS: tuple[tuple[str, str], ...] = (
    ("ReceiptTestimonyCopyNumber", "물품수령증 사본"),
    ("TaxInvoiceCopyNumber", "세금계산서 사본"),
    ("LocalLetterOfCreditCopyNumber", "내국신용장 사본"),
    ("OfferSheetCopyNumber", "물품매도확약서 사본"),
)

# Display text of partial-shipment code 9 ("allowed").
PARTIAL_ALLOWED_LABEL = "허용"

# A Monday, used as the origin when counting Monday-Friday days.
_MONDAY_ORIGIN = "1900-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """Text to money: thousands commas removed; anything unparsable gives null.

    A third decimal place rounds half up.
    """
    return F.regexp_replace(_col(text), ",", "").try_cast(MONEY)


def parse_plain_amount(text: Column | str) -> Column:
    """Text to money without removing commas (EDI amounts are plain numbers)."""
    return _col(text).try_cast(MONEY)


def parse_edi_date(text: Column | str) -> Column:
    """Parse a six-digit ``yyMMdd`` date; years 69-99 mean 19xx, 00-68 mean 20xx.

    Anything other than exactly six digits forming a real date gives null.
    """
    t = _col(text)
    century = F.when(F.substring(t, 1, 2) >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    return F.when(
        t.rlike("^[0-9]{6}$"),
        F.try_to_date(F.concat(century, t), "yyyyMMdd"),
    )


def parse_dotted_date(text: Column | str) -> Column:
    """Parse ``year.month.day`` (four-digit year, one- or two-digit month and day); else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$"), F.try_to_date(t, "yyyy.M.d"))


def format_erp_date(date: Column | str) -> Column:
    """Render a date as ``yyyy.MM.dd`` for ERP entry."""
    return F.date_format(_col(date), "yyyy.MM.dd")


def month_bounds(year: int, month: int) -> tuple[Column, Column]:
    """First and last day of a month as date literals (accepts a one-digit month)."""
    first = F.make_date(F.lit(int(year)), F.lit(int(month)), F.lit(1))
    return first, F.last_day(first)


def is_weekend(date: Column | str) -> Column:
    """True on Saturday and Sunday; null for a null date."""
    return F.weekday(_col(date)) >= 5


def add_business_days(date: Column | str, n: int) -> Column:
    """Add ``n`` Monday-Friday days, no holidays.

    A Saturday or Sunday start counts the next Monday as day 1, which is the
    same as starting from the Friday before it.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    d = _col(date)
    wd = F.weekday(d)
    base = F.when(wd > 4, F.date_add(d, -(wd - 4))).otherwise(d)
    start_wd = F.least(wd, F.lit(4))
    weeks, rem = divmod(n, 5)
    extra = F.when(start_wd + rem > 4, F.lit(2)).otherwise(F.lit(0))
    return F.date_add(base, F.lit(7 * weeks + rem) + extra)


def _weekdays_through(date: Column) -> Column:
    days = F.datediff(date, F.to_date(F.lit(_MONDAY_ORIGIN)))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def business_days_between(start: Column | str, end: Column | str) -> Column:
    """Number of Monday-Friday days d with ``start < d <= end`` (negative if end < start)."""
    return (_weekdays_through(_col(end)) - _weekdays_through(_col(start))).cast("int")


def negotiation_deadline(receipt_date: Column | str) -> Column:
    """Receipt issue date plus five business days."""
    return add_business_days(receipt_date, 5)


def flag_equal(a: Column | str, b: Column | str) -> Column:
    """Equality that is false, never null, when either side is null."""
    return F.coalesce(_col(a) == _col(b), F.lit(False))


def split_port(code: Column | str) -> tuple[Column, Column]:
    """Five-character port code to (two-character country, three-character port)."""
    c = _col(code)
    return F.substring(c, 1, 2), F.substring(c, 3, 3)


def has_length(text: Column | str, n: int) -> Column:
    """True when the text has exactly ``n`` characters; false for null."""
    return F.coalesce(F.length(_col(text)) == n, F.lit(False))


def literal_prefix(pattern: str) -> str:
    """What every match of a pattern that is anchored at the start begins with, as far as it is plain to see."""
    if not pattern.startswith("^") or "|" in pattern or "(?" in pattern:
        return ""
    plain = re.match(r"[\w -]*", pattern[1:]).group()
    # A repeated or optional character is not certain to be there.
    return plain[:-1] if pattern[1 + len(plain) :][:1] in ("*", "?", "{") and plain else plain


def regex_match(value: Column | str, pattern: str) -> Column:
    """Java regular-expression search anywhere in the value.

    An empty pattern keeps every row, nulls included; with a non-empty
    pattern a null value never matches. The literal beginning of an anchored pattern is a
    condition of its own, which Spark pushes down to the scan.
    """
    if pattern == "":
        return F.lit(True)
    found = F.coalesce(_col(value).rlike(pattern), F.lit(False))
    prefix = literal_prefix(pattern)
    return F.startswith(_col(value), F.lit(prefix)) & found if prefix else found


def translate_labels(text: Column | str, labels=DOCUMENT_LABELS) -> Column:
    """Apply the ordered substring replacements to one string column."""
    out = _col(text)
    for tag, label in labels:
        out = F.replace(out, F.lit(tag), F.lit(label))
    return out


def partial_prohibited(partial_code: Column | str) -> Column:
    """Partial-shipment code 9 means allowed (false); any other code, or none, gives true."""
    return ~_col(partial_code).eqNullSafe(F.lit("9"))


def partial_display(partial_code: Column | str) -> Column:
    """Show code 9 as the 'allowed' label: every '9' in the code is replaced."""
    return F.replace(_col(partial_code), F.lit("9"), F.lit(PARTIAL_ALLOWED_LABEL))
