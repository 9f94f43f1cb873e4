"""Prepares crawled documents for training a language model.

Stages run in order.  Each gets all documents that the one before kept, and its
result is written as Parquet and read again, so a lost executor or a restart
never repeats finished stages within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import byte_bpe, language_profiles, mixing, ngram_join, repeated_passages
from clientele.llm.common import join_by_size, read_text_table, stored
from clientele.llm.queries import MIX_WEIGHTS, mix_levels, read_rank_lines
from clientele.session import run_path

MIN_LIKENESS = 0.3                                 # to a language's profile; prose has 0.35 and more
PASSAGE_WORDS = 51
MIX_SHARE = 0.9                                    # of the tokens that reach the mixing stage


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with its text and ``row``.

    ``row`` tells rows apart whose doc_id repeats or is missing; only copies share it.
    """
    return docs.select(F.struct("*").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language in the corpus."""
    keyed = _keyed(docs)
    found = language_profiles.identify(keyed.select(F.col("row").alias("doc_id"), "text"),
                                       language_profiles.learn_profiles(docs))
    undetermined = F.col("lang_pred") == language_profiles.UNDETERMINED
    dropped = found.where(undetermined | (F.col("score") < MIN_LIKENESS)).select(F.col("doc_id").alias("row"))
    return join_by_size(keyed, stored(dropped), "row", "left_anti", 16).select("doc.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies (80 % of word 5-grams).

    One row is kept per class, also where copies share a doc_id or have none.
    """
    keyed = _keyed(docs)
    classes = ngram_join.similar_classes(keyed.select(F.col("row").alias("doc_id"), "text"))
    rows = keyed.groupBy("row").agg(F.min("doc.doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "copies"))
    firsts = stored(classes.select(F.col("doc_id").alias("row"), "component_id").distinct().join(rows, "row")
                    .groupBy("component_id").agg(first.alias("first")).select("first.row", "first.copies"))
    kept = join_by_size(keyed, firsts, "row", "inner", 24)
    return kept.where("copies = 1").union(kept.where("copies > 1").dropDuplicates(["row"])).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur twice; drop documents with no word left."""
    cut = repeated_passages.without_repeated_words(docs, PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights, each once at most."""
    drawn = mixing.draw(docs, mix_levels(), MIX_WEIGHTS, budget_share=MIX_SHARE, max_epochs=1)
    return drawn.select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, read_rank_lines())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_to_weights),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = read_text_table(spark, sf_dir, "documents")
    folder = run_path(spark, "corpus_pipeline", sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
