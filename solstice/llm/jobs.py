"""Entry points over a folder of tables: one function for each step of preparing training text.

Each takes (spark, tables_folder) and returns one row per document, piece or query, with
checksums in place of long texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.llm import filter_audit as FA
from solstice.llm import line_dedup as LD
from solstice.llm import line_quality as LQ
from solstice.llm import near_dedup as ND
from solstice.llm import packing, phrases
from solstice.llm import piece_encoding as PE
from solstice.llm import quality_model as QM
from solstice.llm import sharding
from solstice.llm import suffix_dedup
from solstice.llm import token_store
from solstice.llm import top_k
from solstice.llm.components import saved, small_batches
from solstice.llm.ngram_join import ngram_join
from solstice.session import run_dir
from solstice.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of texts; the session then hands rows to Python in small batches."""
    small_batches(spark)
    return read_table(spark, folder, "documents")


def held_out() -> F.Column:
    """A quarter of all documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of each document and whether line-first cleaning keeps it."""
    judged = documents(spark, folder).select("doc_id", LQ.line_quality("text").alias("found"))
    return judged.select("doc_id", *(f"found.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text decoded from them, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = documents(spark, folder).select("doc_id", PE.encode_pieces("text", model).alias("ids"))
    both = encoded.select("doc_id", "ids", PE.decode_pieces("ids", model).alias("decoded"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard once there are 25."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = documents(spark, folder).select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def fitted_quality_model(spark: SparkSession, folder: str) -> QM.QualityModel:
    learned = documents(spark, folder).where(~held_out())
    return QM.fit_quality_model(QM.labelled_sample(learned, read_table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document from a model of the labelled ones."""
    model = fitted_quality_model(spark, folder)
    scored = documents(spark, folder).select("doc_id", held_out().alias("held_out"),
                                             QM.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' byte-level tokens to a coded store, and describe them from it."""
    path = run_dir(spark, "token_store")
    token_store.write_tokens(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, docs: DataFrame, tokens: F.Column | str = "ids", names_are_text: bool = False) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens.

    ``tokens`` is what to keep of each piece's ``ids``: all of them, or an expression over them.  With
    ``names_are_text``, names of special tokens in a text are encoded like any other text.
    """
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, names_are_text=names_are_text)
    described = pieces.select("doc_id", "piece", "start", "length", tokens)
    return packing.pack(saved(described, "pieces"), key="doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces with their sequence and their place in it."""
    return packed_pieces(spark, documents(spark, folder), F.crc32("ids").alias("ids_crc32")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", top_k.scaled("embedding").alias("embedding"))
    return top_k.top_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    found = ND.near_duplicates(documents(spark, folder))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that an earlier place has, and the spans removed."""
    cut = LD.remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), "removed", "text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that also start elsewhere."""
    cut = suffix_dedup.without_repeats(documents(spark, folder).select("doc_id", "text"))
    size = F.length(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
                      F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in each order, and how they overlap."""
    facts = F.pandas_udf(FA.text_facts, "words long, distinct_words long, chars long, capitals long, symbols long, digest binary")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = documents(spark, folder).select("doc_id", F.col("source").alias("part"), facts("text").alias("fact")).select(
        "doc_id", "part", "fact.*").join(labels, "doc_id", "left")
    return FA.filter_interactions(docs, {
        "A": F.col("words") < 50, "B": 100 * F.col("distinct_words") < 65 * F.col("words"),
        "C": 100 * F.col("capitals") > 5 * F.col("chars"), "D": F.col("symbols") > 0}, copies="E")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most remarkably."""
    return phrases.collocations(documents(spark, folder))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group that each document belongs to by links of 80 % shared five-word runs."""
    return ngram_join(documents(spark, folder))
