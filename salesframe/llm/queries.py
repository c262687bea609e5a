"""Every corpus operator applied to a whole table, as (spark, tables folder) jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import (
    bpe,
    cotraining,
    exact_dedup,
    ngram_join,
    packing,
    page_text,
    phrases,
    secret_scan,
    slot_sharding,
    spotsigs,
    string_kernel,
    toxicity,
)
from salesframe.llm.samples import held_out
from salesframe.sources.tables import read_table

#: The token that ends a packed document.
END_ID = 2
SHARDS = 40


def vocabulary_path() -> str:
    """The word-end BPE file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(), END_ID)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays (the largest id)."""
    return exact_dedup.content_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = slot_sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and number of links of documents whose sets of three-word shingles are at least 90 % alike."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SpotSigs fingerprints of all documents, compared with an edited text and with another document."""
    return spotsigs.edit_stability(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = string_kernel.train(docs.where(~held_out()))
    found = string_kernel.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.where(~held_out()), read_table(spark, tables_dir, "labels").where(~held_out()))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document by its text and by its page, and both combined."""
    docs = read_table(spark, tables_dir, "documents")
    model = cotraining.train(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return cotraining.score_quality(docs, model).select(
        "doc_id", "quality_score", "text_score", "page_score", (F.col("quality_score") >= cotraining.GOOD).alias("good")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of those spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(F.col("sure")), 256).alias("base_sha256"),
        secret_scan.span_list(F.concat("sure", "learned")).alias("spans"),
    )
