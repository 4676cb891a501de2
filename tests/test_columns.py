import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lcdesk.functions import columns as C


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "day, expected",
    [
        ("2024-03-04", "2024-03-11"),  # Monday
        ("2024-03-07", "2024-03-14"),  # Thursday
        ("2024-03-08", "2024-03-15"),  # Friday
        ("2024-03-02", "2024-03-08"),  # Saturday: Monday is day 1
        ("2024-03-03", "2024-03-08"),  # Sunday
    ],
)
def test_five_business_days(spark, day, expected):
    got = _one(spark, C.negotiation_deadline, dt.date.fromisoformat(day), "date")
    assert got == dt.date.fromisoformat(expected)


def test_add_business_days_matches_day_by_day_count(spark):
    start = dt.date(2023, 12, 25)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (0, 1, 3, 5, 7, 12):
        got = {r["d"]: r["r"] for r in df.select("d", C.add_business_days("d", n).alias("r")).collect()}
        for d in days:
            cur = d
            if cur.weekday() >= 5:
                cur -= dt.timedelta(days=cur.weekday() - 4)
            k = 0
            while k < n:
                cur += dt.timedelta(days=1)
                if cur.weekday() < 5:
                    k += 1
            assert got[d] == cur, (d, n)


def test_business_days_between(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 31), dt.date(2024, 11, 5)), (dt.date(2024, 10, 31), dt.date(2024, 10, 31))], "a date, b date")
    got = [r["n"] for r in df.select(C.business_days_between("a", "b").alias("n")).collect()]
    assert got == [3, 0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("680101", dt.date(2068, 1, 1)),
        ("690101", dt.date(1969, 1, 1)),
        ("240229", dt.date(2024, 2, 29)),
        ("240230", None),
        ("24011", None),
        ("", None),
        (" 240101", None),
        (None, None),
    ],
)
def test_edi_dates(spark, text, expected):
    assert _one(spark, C.parse_edi_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024.3.8", dt.date(2024, 3, 8)),
        ("2024.03.08", dt.date(2024, 3, 8)),
        ("2024.02.30", None),
        ("24.03.08", None),
        ("", None),
        ("2024-03-08", None),
    ],
)
def test_dotted_dates(spark, text, expected):
    assert _one(spark, C.parse_dotted_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1,234.565", Decimal("1234.57")),
        ("-5,000", Decimal("-5000.00")),
        ("12", Decimal("12.00")),
        ("", None),
        ("abc", None),
    ],
)
def test_amounts(spark, text, expected):
    assert _one(spark, C.parse_amount, text) == expected


def test_month_bounds(spark):
    lo, hi = C.month_bounds(2024, 2)
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert (r["lo"], r["hi"]) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_split_port_and_length(spark):
    df = spark.createDataFrame([("KRICN",), ("KRPU",), (None,), (" KRIC",)], "p string")
    c, p = C.split_port("p")
    rows = df.select(c.alias("c"), p.alias("p"), C.has_length("p", 5).alias("ok")).collect()
    assert [(r["c"], r["p"], r["ok"]) for r in rows] == [
        ("KR", "ICN", True), ("KR", "PU", False), (None, None, False), (" K", "RIC", True)
    ]


def test_regex_match_rules(spark):
    df = spark.createDataFrame([("L1232409",), ("",), (None,)], "v string")

    def keep(p):
        return [r["v"] for r in df.where(C.regex_match("v", p)).collect()]

    assert keep("") == ["L1232409", "", None]
    assert keep("2409") == ["L1232409"]
    assert keep("^$") == [""]


def test_label_translation_keeps_unknown_tags(spark):
    text = "TaxInvoiceCopyNumber(1) Other(2) "
    assert _one(spark, C.translate_labels, text) == "세금계산서 사본(1) Other(2) "


def test_partial_flags(spark):
    df = spark.createDataFrame([("9",), ("10",), ("",), (None,)], "c string")
    rows = df.select(C.partial_prohibited("c").alias("p"), C.partial_display("c").alias("d")).collect()
    assert [r["p"] for r in rows] == [False, True, True, True]
    assert [r["d"] for r in rows] == ["허용", "10", "", None]


def test_a_search_with_its_literal_beginning_finds_the_same(spark):
    values = [None, "", "ab", "abc", "abbb", "xab", "a", "AB12", "ab\nc", "a-b c"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    wanted = {
        "^ab": "ab", "^ab*": "a", "^ab+": "ab", "^ab?c": "a", "^a|b": "", "^(a)": "", "^ab$": "ab", "^ab{0}": "a", "ab": "", "^": "", "^a-b c": "a-b c",
        "^(?i)ab": "", r"^AB\d{2}": "AB", "^.b": "", "^ab[c]": "ab",
    }
    for pattern, prefix in wanted.items():
        assert C.literal_prefix(pattern) == prefix
        plain = [r["v"] for r in rows.where(F.col("v").rlike(pattern)).collect()]
        assert [r["v"] for r in rows.where(C.regex_match("v", pattern)).collect()] == plain
