"""From raw documents to packed training sequences, in five stored stages.

Each stage takes all documents that the one before it kept, and is written as
Parquet before the next one reads it, so a failure repeats one stage only:

1. language: documents whose language cannot be told go
2. quality: documents that the co-trained classifiers reject go
3. copies: one document of each text stays
4. near copies: one document of each group of similar documents stays
5. packing: what is left is tokenized and packed into training windows
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm import cotraining, exact_dedup, ngram_join, packing, string_kernel
from salesframe.llm.queries import END_ID, vocabulary_path
from salesframe.sources.tables import new_output_dir, read_table, write_table

#: A language is told from this certainty on; a clear text in a known language has about 1.
LEAST_LANGUAGE_SCORE = 0.3
#: Documents go only if they are clearly bad; doubtful ones stay.
LEAST_QUALITY = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the kernel classifier recognises."""
    found = string_kernel.identify_languages(docs, string_kernel.train(docs))
    known = (F.col("lang_pred") != string_kernel.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that text and page together do not show to be bad."""
    model = cotraining.train(docs, read_table(spark, tables_dir, "labels"))
    return cotraining.score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams are at least 80 % alike."""
    return ngram_join.one_of_each_group(docs, width=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_path(), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents``; returns the packed pieces."""
    table = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        table = write_table(stage(spark, table, tables_dir), new_output_dir(spark, f"pipeline/{name.replace(' ', '_')}"))
    return table
