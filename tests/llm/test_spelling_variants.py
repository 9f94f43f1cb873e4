"""Spelling variants against a comparison of all pairs of words; all words are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clientele.llm.spelling_variants import _pairs, spelling_variants, words_in
from clientele.session import stored


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 10 * n else None
        found[word] = [forms[word], None, n, len(near), counts[best] if forms[word] else None]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word][1] = root
    return {w: tuple(v) for w, v in found.items()}


def edited(rng, word):
    place, letter = rng.randrange(len(word)), rng.choice("abé")
    return rng.choice([word[:place] + word[place + 1:], word[:place] + letter + word[place:],
                       word[:place] + letter + word[place + 1:]])


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = []
    for start in ["".join(rng.choices("abé", k=rng.randint(7, 12))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa"]:
        words += [start] * rng.choice([2, 30, 400])
        for _ in range(rng.randint(0, 8)):
            start = edited(rng, start)
            words += [start] * rng.randint(1, 4)
    words += ["storing"] * 300 + ["sturing"] * 30 + ["sturinge"] * 3 + ["short"] * 5 + [None, "", "single-word"]
    rows = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(3)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(rows).collect()}
    assert got == expected(words)
    assert got["sturinge"][:2] == ("sturing", "storing")


def test_words_are_whole_runs_of_letters(spark):
    long_text = "wortende " * 50_000
    docs = spark.createDataFrame(
        [(1, "Überall-HOUSEHOLD x2letters ÀÉÎaaaa"), (2, None), (3, ""), (None, "nameless"), (4, long_text)],
        "doc_id long, text string")
    words = Counter((r["doc_id"], r["word"]) for r in words_in(docs).collect())
    assert words == {(1, "Überall"): 1, (1, "household"): 1, (1, "letters"): 1, (1, "ÀÉÎaaaa"): 1,
                     (None, "nameless"): 1, (4, "wortende"): 50_000}


@pytest.mark.parametrize("words", [[], [None, "", "once"]])
def test_no_words_give_no_rows(spark, words):
    assert spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).count() == 0


def test_no_table_of_words_passes_through_the_driver(spark):
    words = spark.createDataFrame([("holiday",)] * 20 + [("holliday",)] * 2, "word string")
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    for found in (_pairs(stored(counted)), spelling_variants(words)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
