"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_folder) and returns the documents that it keeps, with
all their columns and what it leaves of their texts; the last one returns packed pieces of tokens.
Stages can be run one by one, with the result written in between, or all at once with ``run``.
Ids of documents must be unique and not null.  Stages make the session hand texts to Python in
small batches, as executors keep what memory a stage needed until the last one ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.llm import jobs
from solstice.llm.components import small_batches
from solstice.llm.line_quality import clean_documents
from solstice.llm.near_dedup import near_duplicates
from solstice.llm.quality_model import quality_score
from solstice.llm.suffix_dedup import without_repeats
from solstice.operators.stations import bounded_broadcast


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that fail the word statistics or lose too much text with them.

    Documents with a null or empty text go.
    """
    small_batches(spark)
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below 0.7 with the model of the labelled documents; null texts score as empty ones."""
    small_batches(spark)
    return docs.where(quality_score("text", jobs.fitted_quality_model(spark, folder)) >= 0.7)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, which share 80 % of their word runs.

    Texts without words are no copies of one another and all stay.
    """
    small_batches(spark)
    copies = near_duplicates(docs, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti")


def repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of strings out of the texts, from 200 bytes: some 50 short words.

    The first copy stays, and words that a cut would split go with it.
    """
    small_batches(spark)
    cut = without_repeats(docs, length=200, keep_first=True, whole_words=True)
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents left, in sequences of at most 2048 tokens.

    A null or empty text gives a piece with the end mark alone.
    """
    small_batches(spark)
    return jobs.packed_pieces(spark, docs, names_are_text=True)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", one_of_each_group),
    ("repeated strings", repeated_strings),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables, each written before the next."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = jobs.saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
