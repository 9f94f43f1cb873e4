"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word boundaries included) by rank.  A document is assigned to the language
whose profile its own ranking is least out of place with: the distance sums,
over the document's top n-grams, how far each rank lies from the profile's,
and a full profile length for an n-gram that the profile lacks.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.byte_bpe import LETTER, codepoint_classes
from clientele.llm.common import Tally, lean

UNDETERMINED = "und"
PROFILE_LENGTH = 400
LETTER_BITS = 18


@lru_cache(maxsize=1)
def _letter_ids() -> np.ndarray:
    """Id of each code point's lower-case letter; 0 for everything else."""
    letters = np.flatnonzero(codepoint_classes() == LETTER)
    ids = np.zeros(sys.maxunicode + 1, np.int64)
    ids[letters] = np.arange(1, len(letters) + 1)
    lowered = [ord(low) if len(low := chr(c).lower()) == 1 else c for c in letters.tolist()]
    ids[letters] = ids[lowered]
    return ids


def letter_grams(text) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a text with their counts, in key order."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    ids = _letter_ids()[codes]
    ids = ids[(ids != 0) | np.append(True, ids[:-1] != 0)]      # one gap between words
    ids = np.concatenate([[0], ids, [0]])
    pairs = (ids[:-1] << LETTER_BITS) | ids[1:]
    triples = (pairs[:-1] << LETTER_BITS) | ids[2:]
    tag = 3 * LETTER_BITS
    grams = np.concatenate([ids[ids != 0], pairs[pairs != 0] | (1 << tag),
                            triples[triples != 0] | (2 << tag)])
    return np.unique(grams, return_counts=True)


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> pd.DataFrame:
    """Top ``length`` n-grams per language over all given documents.

    Columns lang, gram, place (0 is the most frequent; ties by n-gram key).
    Rows without a language or text teach nothing.  The result has ``length``
    rows per language at most, whatever the size of the input.
    """
    def count(batches):
        by_language: dict[str, Tally] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                by_language.setdefault(lang, Tally()).add(*letter_grams(text))
        for lang, tally in by_language.items():
            grams, counts = tally.merged()
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    totals = (known.mapInPandas(lean(count), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (totals.withColumn("rank", place).where(F.col("rank") <= length)      # trimmed before the shuffle
            .select("lang", "gram", (F.col("rank") - 1).alias("place")).toArrow().to_pandas())


def identify(docs: DataFrame, profiles: pd.DataFrame, length: int = PROFILE_LENGTH,
             also: dict[str, Column] | None = None) -> DataFrame:
    """Predicted language of every text: doc_id, the ``also`` columns, lang_pred, score.

    ``score`` is 1 for a ranking equal to the profile's and 0 for one that
    shares nothing with it.  A text that is null or has no letter gets ``und``
    and 0, as does every text when there are no profiles.  Ties go to the first
    language in alphabetical order.  Repeated rows are judged each.
    """
    languages = sorted(profiles["lang"].unique())
    keys = np.unique(profiles["gram"].to_numpy(np.int64))
    places = np.full((len(keys) + 1, len(languages)), -1, np.int32)
    places[np.searchsorted(keys, profiles["gram"]),
           np.searchsorted(np.array(languages, object), profiles["lang"])] = profiles["place"]
    shared = docs.sparkSession.sparkContext.broadcast((keys, places))

    def judge(text):
        keys, places = shared.value
        grams, counts = letter_grams(text)
        if not len(grams) or not len(keys):
            return UNDETERMINED, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[:length]]
        found = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = np.where(keys[found] == grams, found, len(keys))
        theirs = places[found]
        apart = np.abs(theirs - np.arange(len(grams), dtype=np.int32)[:, None])
        totals = np.where(theirs < 0, length, apart).sum(axis=0)
        best = int(totals.argmin())
        return languages[best], 1.0 - float(totals[best]) / (length * len(grams))

    def run(batches):
        for batch in batches:
            judged = [judge(text) for text in batch.pop("text")]
            batch["lang_pred"], batch["score"] = zip(*judged) if judged else ((), ())
            yield batch

    chosen = docs.select("doc_id", "text", *[c.alias(n) for n, c in (also or {}).items()])
    kept = chosen.drop("text")
    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes), "lang_pred string", "score double"])
    return chosen.mapInPandas(lean(run), schema)
