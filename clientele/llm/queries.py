"""One query per text operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import (
    byte_bpe,
    byte_ppm,
    language_profiles,
    mixing,
    ngram_join,
    quality_trees,
    repeated_passages,
    simhash,
    toxicity,
    url_templates,
    whitening,
    winnowing,
)
from clientele.llm.common import held_out, read_text_table

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2

# Host and path rules for crawled pages; everything else is judged by template.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# What a page's source holds besides its text.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"

# Target mix: prose over tables, and languages evened out.  The weights of
# siblings are relative; a source without an entry has weight 1.
MIX_WEIGHTS = {"prose": 9.0, "table": 1.0, "prose/en": 4.0, "prose/de": 2.0, "prose/fr": 2.0, "prose/es": 2.0}


def read_rank_lines(path: str | None = None) -> bytes:
    """A tokenizer's rank file; by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it is good enough to keep."""
    return quality_trees.judge_quality(read_text_table(spark, data_dir, "documents"),
                                       read_text_table(spark, data_dir, "labels"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return byte_bpe.round_trip_digests(read_text_table(spark, data_dir, "documents"), read_rank_lines())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of them."""
    docs = read_text_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    model = toxicity.learn_toxicity(docs.where(~apart), read_text_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, {"held_out": apart})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter of them."""
    docs = read_text_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    profiles = language_profiles.learn_profiles(docs.where(~apart))
    return language_profiles.identify(docs, profiles, also={"held_out": apart})


def mix_levels() -> dict:
    """Tree of the training mix: form of the text, language, source."""
    bars = F.length("text") - F.length(F.replace(F.col("text"), F.lit(" | "), F.lit("  ")))
    return {"domain": F.when(bars * 50 > F.length("text"), "table").otherwise("prose"),
            "language": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for a training mix as large as the input, once per epoch drawn."""
    levels = mix_levels()
    drawn = mixing.draw(read_text_table(spark, data_dir, "documents"), levels, MIX_WEIGHTS)
    return drawn.select("doc_id", *[c.alias(n) for n, c in levels.items()],
                        F.col("_epoch").alias("epoch"), F.col("_tokens").alias("n_tokens"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness."""
    return winnowing.compare_with_edits(read_text_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned without a held-out seventh of them."""
    docs = read_text_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), MODEL_FOLDS, MODEL_HELD_OUT)
    return byte_ppm.score_texts(docs, docs.where(~apart), {"held_out": apart})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each crawled URL, by rule or by learned template.

    Pages are known to be poor if their text is toxic, as a model learned from the
    labelled documents judges it.  A page's own host name is taken out of its text
    first, so that no address counts as evidence against itself.
    """
    docs, labels = (read_text_table(spark, data_dir, name) for name in ("documents", "labels"))
    host, _ = url_templates.url_parts(F.col("url"))
    source = F.when(host == "", F.col("html")).otherwise(F.replace("html", host, F.lit(" ")))
    texts = read_text_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"), "url", F.regexp_replace(source, MARKUP, " ").alias("text"))
    judged = toxicity.score_toxicity(texts, toxicity.learn_toxicity(docs, labels), {"url": F.col("url")})
    return url_templates.judge_urls(judged.withColumnRenamed("doc_id", "page_id"), URL_RULES, F.col("predicted") == 1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-identical documents (90 % of joint word triples) of every document."""
    return ngram_join.similar_classes(read_text_table(spark, data_dir, "documents"), gram=3, percent=90)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    return repeated_passages.removal_report(read_text_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading components of every embedding, unrelated and of variance 1."""
    return whitening.whiten(read_text_table(spark, data_dir, "embeddings"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of documents with nearly equal SimHash fingerprints, for every document."""
    return simhash.near_duplicates(read_text_table(spark, data_dir, "documents"))
