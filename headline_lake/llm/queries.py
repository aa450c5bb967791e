"""The operators of this package applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.llm import (
    line_dedup,
    mixing,
    neighbours,
    passages,
    phrases,
    quality,
    resampling,
    simhash_dedup,
    tokenizer,
    toxicity,
    url_filter,
    vector_dedup,
    warc,
)
from headline_lake.sources.tables import read_table
from headline_lake.workspace import new_work_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its near-duplicate group."""
    found = simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest every document's token ids and the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = tokenizer.encode_and_decode(docs, tokenizer.read_model())
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    return quality.score_quality(docs, labels).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


URL_RULES = [
    url_filter.Rule("com", "/", True),
    url_filter.Rule("example.com", "/en/", False),
    url_filter.Rule("www.example.com", "/en/", True),
    url_filter.Rule("net", "/es/", False),
    url_filter.Rule("net", "/fr/", False),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each vector's near-duplicates and name its group."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how many words of every document a mix of the sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    columns = ["doc_id", "size", "source_size", "target", "taken", "position", "again"]
    return mixing.mix_sources(docs).select(*columns)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with one occurrence of every repeated line."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back through the index."""
    folder = new_work_dir(spark, "warc")
    captures = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    found = warc.look_up(captures, warc.write_index(captures, folder), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that resemble benchmark texts rather."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the phrases of every language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest every document without the passages of 50 bytes or more that earlier ones have."""
    cleaned = passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"), 50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
