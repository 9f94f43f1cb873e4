"""Groups spelling variants: words one edit apart, led by the most frequent one.

Pairs are found by asymmetric chunks.  The shorter word of a pair (either one, if
both are as long) gives two disjoint chunks, its halves; the other gives its
positional grams of the same sizes.  One edit leaves one half as it is, moved by
one letter at most.  The edit then lies in the other half, of which again one half
is left as it is, so candidates must agree in both.  This keeps common beginnings
and endings from pairing all words that have them.  Each candidate is verified.

All tables grow with the vocabulary.  Compressed files make them look small enough to
broadcast, which would pass them through the driver, so joins are told to merge.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import stored

LETTERS = "a-zÀ-ÿ"                       # after A-Z were lower-cased
MIN_LENGTH = 7


def words_in(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id and word for each run of at least ``min_length`` letters in each whole text.

    Only A-Z are lower-cased.  A null or empty text has no words.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _without_quarter(length: Column, moved: int) -> Column:
    """What a word shares with one of ``length`` letters if their edit lies in a given quarter.

    One value per quarter.  ``moved`` is by how many letters the word is longer.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    rest = lambda k: F.xxhash64(F.lit(k), length, F.substring("word", F.lit(1), cuts[k]),
                                F.substring("word", cuts[k + 1] + (1 + moved), F.length("word")))
    return F.array(*[rest(k) for k in range(4)])


def _pairs(words: DataFrame) -> DataFrame:
    """word, n, near and near_n once for each two of ``words`` (word, n) one edit apart."""
    length = F.length("word")
    keyed = lambda chunks: words.select(F.explode(chunks).alias("key"), "word", "n")
    chunks = keyed(_without_quarter(length, 0))
    other = lambda rows: rows.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge")
    one_edit = F.levenshtein("word", "near", 1) == 1
    replaced = chunks.join(other(chunks), "key").where(
        (F.col("word") < F.col("near")) & (F.length("word") == F.length("near")) & one_edit)
    longer = keyed(_without_quarter(length - 1, 1))
    # A letter doubled at the border of two quarters is found in both.
    added = chunks.join(other(longer), "key").where(
        (F.length("word") + 1 == F.length("near")) & one_edit).dropDuplicates(["word", "near"])
    return replaced.union(added).drop("key")


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for each two of ``words`` (word, n) one edit apart, in both directions."""
    pairs = stored(_pairs(words))
    return pairs.select("word", "near", "near_n").union(
        pairs.select(F.col("near"), F.col("word"), F.col("n")))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """word and root: where following ``forms`` (word, form) ends.

    Each form is several times as frequent as its word, so chains are no longer
    than the number of binary digits of ``most``; each turn doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, int(most).bit_length())))):
        roots = stored(roots)
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        roots = roots.join(after.hint("merge"), "root", "left").select("word", F.coalesce("after", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, min_count: int = 2, times: int = 10,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word, from one row per occurrence.

    n counts the occurrences; words with fewer than ``min_count``, or shorter than
    ``min_length``, are left out, null words too.  n_near counts the words one edit away.  form is
    the most frequent of them (ties: the first by code points) if it occurs at least
    ``times`` (2 or more) as often as the word, else null.  root is where forms lead in the
    end, or the word itself.  Repeated rows are further occurrences.
    """
    counted = stored(words.where(F.length("word") >= min_length).groupBy("word")
                     .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rank")
    leads = form_n >= times * F.col("n")
    found = stored(counted.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, form_n).alias("form_n")))
    most = found.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form is not null"), most)
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
