"""Month-end history, lists per sales representative and deadlines by a business calendar."""

import datetime as dt

from pyspark.sql import functions as F

from lcdesk import jobs
from lcdesk.plans.followup import calendar_deadlines, month_ends
from lcdesk.schemas import RAW_TABLES
from lcdesk.sources.tables import read_table
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows

ARRIVAL = {
    "edi_messages": "received_at",
    "erp_invoice_rows": "exported_at",
    "erp_lcs": "extracted_at",
    "negotiation_entries": "entered_at",
    "doc_deletions": "requested_at",
}


def test_history_equals_a_reconciliation_of_what_had_arrived(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    history = jobs.reconciliation_history(spark, root)
    assert {r.month_end for r in history.select("month_end").distinct().collect()} <= {
        dt.date(2024, m, d) for m, d in zip(range(1, 13), (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), strict=True)
    }
    for end in ("2024-08-31", "2024-10-31"):
        then = f"{scratch_dir}/{end}"
        for name in RAW_TABLES:
            rows = spark.read.parquet(f"{root}/{name}.parquet")
            if name in ARRIVAL:
                rows = rows.where(F.to_date(ARRIVAL[name]) <= F.lit(end))
            rows.write.parquet(f"{then}/{name}.parquet")
        cols = [c for c in history.columns if c != "month_end"]
        want = spark_rows(jobs.invoice_reconciliation(spark, then, end).select(*cols))
        got = spark_rows(history.where(F.col("month_end") == F.lit(end)).select(*cols))
        assert want
        assert_same(got, want, cols, end)


def test_history_copies_no_document_for_each_month_end(spark):
    """A task sorts the documents of one report at a time; copies for every month end would multiply its memory."""
    i = jobs.Inputs(spark, f"{data_root()}/sf0.001")
    history = jobs.reconciliations_at(i, month_ends(2024))
    assert "Generate" not in history._jdf.queryExecution().optimizedPlan().toString()


def test_each_representative_gets_a_list(spark):
    root = f"{data_root()}/sf0.01"
    requests = jobs.action_requests(spark, root)
    folder = f"{jobs.tables_folder(spark, root)}/action_requests"
    lists = read_table(spark, f"{folder}/by_representative")
    apart = read_table(spark, f"{folder}/unassigned")
    assert lists.count() + apart.count() == requests.count()
    assert apart.where("sales_rep is not null").count() == 0
    # The id names the list, also where two names share it.
    assert lists.where("representative <> coalesce(nullif(sales_rep_id, ''), sales_rep)").count() == 0
    assert lists.select("representative").distinct().count() > 1


def test_deadline_counts_the_business_days_of_the_calendar(spark):
    # Two closed weeks, a Saturday worked in exchange, then no calendar at all.
    closed = [(dt.date(2024, 5, d), False) for d in range(6, 18)] + [(dt.date(2024, 5, 18), True)]
    calendar = spark.createDataFrame(closed, "date date, is_business_day boolean")
    dates = spark.createDataFrame([(dt.date(2024, 5, 3),), (dt.date(2024, 5, 3),), (dt.date(2024, 6, 1),), (None,)], "start date")
    got = {r.start: r.deadline for r in calendar_deadlines(dates, calendar).collect()}
    assert got == {dt.date(2024, 5, 3): dt.date(2024, 5, 23), dt.date(2024, 6, 1): dt.date(2024, 6, 7)}
    none = calendar_deadlines(dates, calendar.limit(0)).collect()
    assert {r.start: r.deadline for r in none} == {dt.date(2024, 5, 3): dt.date(2024, 5, 10), dt.date(2024, 6, 1): dt.date(2024, 6, 7)}
