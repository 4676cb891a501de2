"""Versioned tables: parallel writers, loads that touch few files, key searches."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lcdesk.operators.keyed import latest_per_key
from lcdesk.sources import tables as T


@pytest.fixture
def small_files(spark):
    """Written files of at most 10 rows."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def numbers(spark, low, high, value=0):
    return spark.range(low, high).select(F.format_string("k%05d", "id").alias("key"), F.lit(value).cast("long").alias("value"))


def upsert(spark, path, batch):
    return T.merge_table(
        spark, path, "key", lambda rows: rows.join(batch.select("key"), "key", "left_semi"),
        lambda old: latest_per_key(batch if old is None else old.unionByName(batch), "key", ["value"]),
    )


def test_parallel_writers_take_versions_of_their_own(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    with ThreadPoolExecutor(6) as pool:
        paths = list(pool.map(lambda n: T.commit_table(numbers(spark, 0, 50, n), path), range(12)))
    assert len(set(paths)) == 12 == len(T.list_names(spark, path))
    for n, p in enumerate(paths):
        assert [tuple(r) for r in spark.read.parquet(p).groupBy("value").count().collect()] == [(n, 50)]


def test_parallel_loads_are_all_kept(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    T.commit_table(numbers(spark, 0, 100), path, key="key")
    with ThreadPoolExecutor(4) as pool:
        # Each load brings ten rows of its own, and all of them correct the first ten.
        list(pool.map(lambda n: upsert(spark, path, numbers(spark, 100 * n, 100 * n + 10, n).union(numbers(spark, 0, 10, n))), range(1, 9)))
    got = {r["key"]: r["value"] for r in T.read_table(spark, path).collect()}
    assert T.read_table(spark, path).count() == len(got) == 180
    assert all(got[f"k{i:05d}"] == 8 for i in range(10)) and all(got[f"k{100 * n + i:05d}"] == n for n in range(1, 9) for i in range(10))


def test_parallel_snapshots_and_exports_get_numbers_of_their_own(spark, scratch_dir):
    with ThreadPoolExecutor(4) as pool:
        saved = list(pool.map(lambda n: T.snapshot_table(numbers(spark, 0, 5, n), scratch_dir, "t", "2024-10-31")[0], range(8)))
        texts = list(pool.map(lambda n: T.export_tsv(numbers(spark, 0, 5, n), f"{scratch_dir}/text"), range(8)))
    assert sorted(saved) == [f"{scratch_dir}/t_20241031_{n}" for n in range(8)]
    assert sorted(texts) == [f"{scratch_dir}/text/v00000{n}" for n in range(1, 9)]
    assert all(spark.read.parquet(p).select("value").distinct().count() == 1 for p in saved)
    assert all(spark.read.csv(p, sep="\t", header=False).count() == 6 for p in texts)


def test_a_load_of_one_key_leaves_the_other_files(spark, scratch_dir, small_files):
    path = f"{scratch_dir}/t"
    T.commit_table(numbers(spark, 0, 200), path, key="key")
    before = set(T.current_version(spark, path).files(spark))
    upsert(spark, path, numbers(spark, 57, 58, 3))
    after = T.current_version(spark, path)
    assert len(before) >= 20 and len(before - set(after.files(spark))) == 1
    upsert(spark, path, numbers(spark, 500, 501, 3))  # a new key touches no file
    assert set(after.files(spark)) < set(T.current_version(spark, path).files(spark))
    got = {r["key"]: r["value"] for r in T.read_table(spark, path).collect()}
    assert len(got) == 201 and {k for k, v in got.items() if v == 3} == {"k00057", "k00500"}


def test_a_search_by_key_reads_few_files(spark, scratch_dir, small_files):
    path = f"{scratch_dir}/t"
    T.commit_table(numbers(spark, 0, 300), path, key="key")
    upsert(spark, path, numbers(spark, 123, 125, 1))
    for prefix, keys in (("k0012", 10), ("k001", 100), ("k00123", 1), ("", 300), ("x", 0), ("k", 300)):
        found = T.read_prefix(spark, T.current_version(spark, path), "key", prefix)
        assert found.count() == keys
        if keys == 10:
            assert len(found.inputFiles()) <= 4 < 30 <= len(T.current_version(spark, path).files(spark))


def test_a_stopped_write_is_not_seen(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    T.commit_table(numbers(spark, 0, 5), path)
    with pytest.raises(Exception, match="broken row"):
        T.commit_table(numbers(spark, 0, 5).withColumn("value", F.raise_error(F.lit("broken row")).cast("long")), path)
    assert T.read_table(spark, path).count() == 5 and T.current_version(spark, path).number == 1


def test_the_states_of_inputs_follow_their_files(spark, scratch_dir):
    for name in ("a", "b"):
        numbers(spark, 0, 5).write.parquet(f"{scratch_dir}/{name}.parquet")
    first = T.input_states(spark, scratch_dir, ["a", "b", "absent"])
    assert first == T.input_states(spark, scratch_dir, ["absent", "b", "a"]) and first["absent"] == ""
    numbers(spark, 5, 6).write.mode("append").parquet(f"{scratch_dir}/b.parquet")
    second = T.input_states(spark, scratch_dir, ["a", "b"])
    assert second["a"] == first["a"] and second["b"] != first["b"]
