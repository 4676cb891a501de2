"""The corpus operators applied to whole tables with production parameters.

Each function takes the session and a folder with ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet tables, and returns one row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lcdesk.llm import bpe, infilling, kernel_quality, mixing, neighbours, quality, shards, simhash, toxicity, url_rules, vector_codes
from lcdesk.llm.common import labelled_sample, read, saved

#: Labelled documents that the toxicity model is fitted on, about.
TOXICITY_ROWS = 12_000
#: The first domain is a broad crawl and counts less than the curated ones; English counts double.
WEIGHTS = {("0",): 0.5, ("1",): 1.0, ("2",): 1.0, ("3",): 1.0} | {(d, "en"): 2.0 for d in "0123"}
#: URL policy: the longest rule that fits decides.
URL_POLICY = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A fifth of the documents, by their id, whose labels the toxicity model never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(labelled_sample(docs, labels.where(~held_out()), "toxic", TOXICITY_ROWS))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and the ``terms`` found."""
    docs = read(spark, root, "documents")
    model = toxicity_model(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", toxicity.score("text", model).alias("r"))
    return scored.select("doc_id", held_out().alias("held_out"), "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.terms")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.IsolationForest | None:
    """Learned from all labelled documents; ``docs`` has ``doc_id`` and the rule ``statistics`` of the text."""
    return quality.learn(kernel_quality.labelled(docs, labels, "quality"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, whether the base rule rejects it, and whether it is kept."""
    docs = saved(read(spark, root, "documents").select("doc_id", quality.statistics("text").alias("statistics")))
    model = quality_model(docs, read(spark, root, "labels"))
    return docs.select("doc_id", quality.verdict("statistics", model).alias("r")).select("doc_id", "r.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and the smallest id of its group of near-duplicates."""
    docs = read(spark, root, "documents")
    found = simhash.near_duplicates(docs.select("doc_id", simhash.fingerprint("text", shingle=3).alias("fingerprint")), distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_levels() -> dict[str, Column]:
    """Domain, language and source of a document. Sources are numbered; five in a row are a domain."""
    number = F.regexp_extract("source", r"(\d{1,9})$", 1).try_cast("int")
    return {"domain": F.floor(number / 5), "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents that make up a mix of 80% of the corpus's tokens, small sources up to three times."""
    docs = read(spark, root, "documents")
    mixed = mixing.mix(docs, source_levels(), WEIGHTS, share=0.8, epochs=3)
    return mixed.select("doc_id", "lang", "source", F.col("mix_epoch").alias("epoch"))


def token_digests(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = read(spark, root, "documents").select("doc_id", bpe.encode_decode("text", tokenizer_file(tokenizer_folder)).alias("r"))
    return coded.select(
        "doc_id",
        (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("r.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("r.decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def text_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal size; equal texts share a shard."""
    placed = shards.assign(read(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by the policy or else by rules mined from labels.

    A page carries the labels of the document with its number; one of bad quality or toxic is bad.
    """
    pages, labels = read(spark, root, "pages"), read(spark, root, "labels")
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.where("quality is not null or toxic is not null").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    labelled = pages.select("page_id", url_rules.url_tokens("url").alias("tokens")).join(known, "page_id")
    return url_rules.judge(pages, URL_POLICY, url_rules.mine_rules(labelled))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates with its label, and the smallest id of its group."""
    return neighbours.near_duplicates(read(spark, root, "embeddings"), threshold=0.98)


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the output and of the text rebuilt from it."""
    moved = infilling.fill_in_middle(read(spark, root, "documents"))
    return moved.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's 16-byte code, its squared error, the error of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(read(spark, root, "embeddings"), parts=16, entries=64, rounds=2)
    digest = None if books is None else vector_codes.books_digest(books)
    return vector_codes.with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256"))


def quality_held_out() -> Column:
    """A third of the documents, by their id, whose labels the quality classifier never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = saved(read(spark, root, "documents").select("doc_id", kernel_quality.statistics("text").alias("statistics")))
    labels = read(spark, root, "labels").where(~quality_held_out())
    model = kernel_quality.fit(kernel_quality.labelled(docs, labels, "quality"))
    scored = docs.select("doc_id", quality_held_out().alias("held_out"), kernel_quality.score("statistics", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
