"""Streaming jobs end equal to the batch jobs, whatever the arrival order, and survive restarts."""

import os
import random

import pyarrow.parquet as pq

from lcdesk import jobs
from lcdesk.plans.inbox import distinct_messages
from lcdesk.schemas import RAW_TABLES
from lcdesk.streaming import inbox_counts as SC
from tests.conftest import data_root
from tests.frames import assert_same, spark_rows


def _split_copy(src_root, dst_root, names, parts=4, seed=1):
    """Copy tables as folders of several files holding shuffled slices of the rows."""
    rng = random.Random(seed)
    for name in names:
        table = pq.read_table(f"{src_root}/{name}.parquet")
        idx = list(range(table.num_rows))
        rng.shuffle(idx)
        folder = f"{dst_root}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        step = max(1, len(idx) // parts + 1)
        for k in range(parts):
            chunk = sorted(idx[k * step:(k + 1) * step])
            if chunk:
                pq.write_table(table.take(chunk), f"{folder}/part-{k:03d}.parquet")


STATIC = ("sender_map", "counterparties")


def test_hourly_counts_stream_equals_batch(spark, scratch_dir):
    src = f"{data_root()}/sf0.01"
    _split_copy(src, scratch_dir, ["edi_messages"], parts=5, seed=9)
    table = f"{scratch_dir}/counts"
    got = SC.run_inbox_hourly_counts(spark, scratch_dir, table, max_files_per_trigger=1)
    batch = SC.hourly_counts(spark.read.schema(RAW_TABLES["edi_messages"]).parquet(f"{src}/edi_messages.parquet"))
    cols = ["msg_type", "window_start", "messages"]
    assert_same(spark_rows(got), spark_rows(batch), cols, "hourly counts")
    total = distinct_messages(spark.read.parquet(f"{src}/edi_messages.parquet")).count()
    assert sum(r["messages"] for r in got.collect()) == total
    again = SC.run_inbox_hourly_counts(spark, scratch_dir, table, max_files_per_trigger=1)
    assert_same(spark_rows(again), spark_rows(batch), cols, "restart")


def test_old_dated_and_replaced_files_count(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    _split_copy(src, f"{scratch_dir}/staged", ["edi_messages"], parts=3, seed=2)
    live = f"{scratch_dir}/live/edi_messages.parquet"
    os.makedirs(live)
    names = sorted(os.listdir(f"{scratch_dir}/staged/edi_messages.parquet"))
    tables = [pq.read_table(f"{scratch_dir}/staged/edi_messages.parquet/{n}") for n in names]

    def counts():
        got = SC.run_inbox_hourly_counts(spark, f"{scratch_dir}/live", f"{scratch_dir}/state")
        want = SC.hourly_counts(spark.read.schema(RAW_TABLES["edi_messages"]).parquet(live))
        assert_same(spark_rows(got), spark_rows(want), ["msg_type", "window_start", "messages"])

    pq.write_table(tables[0].slice(0, 5), f"{live}/a.parquet")
    counts()
    pq.write_table(tables[1], f"{live}/b.parquet")
    os.utime(f"{live}/b.parquet", (1_600_000_000, 1_600_000_000))
    counts()
    pq.write_table(tables[0], f"{live}/a.parquet")  # a fuller export under the same name
    counts()
