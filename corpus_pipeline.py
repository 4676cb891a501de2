"""From raw documents to token ids: five stages, each on what its predecessor kept.

``STAGES`` lists the stages in order. Each takes the session, the documents so far and
the folder of the corpus tables, and returns a DataFrame. All but the last return
documents with the columns they came with. ``run`` writes every stage's result
as Parquet into the cluster's shared folder and reads it back, so a lost
executor costs no more than its own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcdesk.llm import bpe, mixing, quality, queries, simhash, toxicity
from lcdesk.llm.common import join_small, read, saved
from lcdesk.sources.tables import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5; null and empty texts stay. Every row is judged by itself."""
    model = queries.toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score("text", model)["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rule and that the isolation forest finds ordinary; null and empty texts go."""
    counted = docs.select("doc_id", quality.statistics("text").alias("statistics"))
    model = queries.quality_model(counted, read(spark, sf_dir, "labels"))
    return docs.where(quality.judge("text", model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates.

    Rows are told apart by a number of their own, so null and repeated ids are no matter: of equal rows one stays, and a text of
    its own stays whatever its id. Null and empty texts are one group. The rows are written once with number and fingerprint.
    """
    path = f"{checkpoint_root(spark)}/fingerprints-{uuid.uuid4().hex}"
    marked = docs.select("*", F.monotonically_increasing_id().alias("_row"), simhash.fingerprint("text", shingle=3).alias("_fingerprint"))
    marked.write.parquet(path)
    rows = spark.read.parquet(path)
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), F.col("_fingerprint").alias("fingerprint")), distance=2)
    copies = saved(found.where("component_id != doc_id").select(F.col("doc_id").alias("_row")))
    return join_small(rows, copies, ["_row"], "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select 80% of the tokens by the target weights of domains, languages and sources.

    A null language or source is a branch of its own. Rows with equal ids are selected together.
    """
    return mixing.mix(docs, queries.source_levels(), queries.WEIGHTS, share=0.8, epochs=1).drop("mix_epoch")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed unsigned 32-bit integers) of each document, and the text they decode to; a null text has none."""
    coded = docs.select("doc_id", "lang", "source", bpe.encode_decode("text", queries.tokenizer_file()).alias("r"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"), "r.ids", "r.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
