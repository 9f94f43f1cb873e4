"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; everything else is unlabelled and may hold
toxic text too.  A logistic model over the words of a text is fitted by the
non-negative positive-unlabelled risk: the unlabelled part, corrected by the class
prior, estimates the risk on harmless text, and once that estimate falls below
zero its gradient is reversed, which stops the model from memorising examples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import bounded_sample, lean, utf8

BINS = 1 << 20
MAX_TOXIC, MAX_UNLABELLED = 10_000, 20_000
CACHE_ENTRIES = 250_000                            # words per task
# ASCII letters in lower case; every other ASCII character separates words.
FOLD = bytes(c if c >= 0x80 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
             for c in range(256))


class WordBins(dict):
    """Maps a word to its hashed feature; each task has its own."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = feature = xxhash.xxh3_64_intdigest(word) % BINS
        return feature


def word_features(text, bins: WordBins) -> set[int]:
    """Hashed features of the distinct words of a text; null and empty have none."""
    return set(map(bins.__getitem__, utf8(text).translate(FOLD).split()))


class TokenSet:
    """Feature sets of many texts as one flat array, for array arithmetic."""

    def __init__(self, texts: list[np.ndarray], place: np.ndarray):
        lengths = [len(t) for t in texts]
        self.rows = np.repeat(np.arange(len(texts)), lengths)
        self.features = place[np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)]
        kept = self.features >= 0
        self.rows, self.features, self.n = self.rows[kept], self.features[kept], len(texts)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(self.rows, weights[self.features], self.n)

    def gradient(self, slopes: np.ndarray, size: int) -> tuple[np.ndarray, float]:
        return np.bincount(self.features, slopes[self.rows], size), slopes.sum()


def fit_positive_unlabelled(toxic: list, unlabelled: list, prior: float, steps: int = 300,
                            rate: float = 0.1, decay: float = 1e-4,
                            least: float = 0.01, lift: float = 3.0) -> tuple[dict[int, float], float]:
    """Weights of features and the bias, by the non-negative risk estimator.

    Equal examples count once.  Only words in at least a share ``least`` of the
    toxic examples, and ``lift`` times as common there as in unlabelled text,
    carry weight: others could only fit the sample's chance differences.
    """
    toxic, unlabelled = ([np.frombuffer(x, np.int64) for x in sorted({
        np.asarray(t, np.int64).tobytes() for t in texts})] for texts in (toxic, unlabelled))
    if not toxic:
        return {}, -1.0
    counts, common = (np.bincount(np.concatenate([*texts, np.zeros(0, np.int64)]), minlength=BINS)
                      for texts in (toxic, unlabelled))
    used = np.flatnonzero((counts >= max(1, least * len(toxic)))
                          & (counts * len(unlabelled) >= lift * common * len(toxic)))
    place = np.full(BINS, -1, np.int64)
    place[used] = np.arange(len(used))
    positive, rest = TokenSet(toxic, place), TokenSet(unlabelled, place)
    size = len(used)
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    moment, spread = np.zeros(size + 1), np.zeros(size + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        p, u = positive.margins(weights, bias), rest.margins(weights, bias)
        harmless = (np.logaddexp(0, u).sum() / max(1, rest.n)
                    - prior * np.logaddexp(0, p).sum() / positive.n)
        of_p = prior * sigmoid(p) / positive.n      # slope of the loss as harmless
        of_u = sigmoid(u) / max(1, rest.n)
        if harmless >= 0:
            parts = positive.gradient(-prior * sigmoid(-p) / positive.n - of_p, size), rest.gradient(of_u, size)
        else:
            parts = positive.gradient(of_p, size), rest.gradient(-of_u, size)
        gradient = np.append(parts[0][0] + parts[1][0] + decay * weights, parts[0][1] + parts[1][1])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return dict(zip(used.tolist(), weights.tolist())), float(bias)


def _features(docs: DataFrame) -> list[np.ndarray]:
    def run(batches):
        bins = WordBins()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "features": [sorted(word_features(t, bins)) for t in batch["text"]]})

    rows = docs.select("doc_id", "text").mapInPandas(lean(run), "doc_id long, features array<int>").toArrow().to_pandas()
    return [np.asarray(f) for f in rows.sort_values("doc_id")["features"]]


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC,
                   max_unlabelled: int = MAX_UNLABELLED) -> tuple[dict[int, float], float]:
    """Fit on the documents given; ``labels`` has doc_id and toxic.

    Rows with toxic = 1 are the confirmed examples; all rows together count as
    unlabelled.  Both are hashed samples of about the given sizes.  The class
    prior is the toxic share among labelled rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    known = docs.select("doc_id").join(marks, "doc_id")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    confirmed = known.where("toxic = 1").select("doc_id")
    chosen = bounded_sample(confirmed, "doc_id", max_toxic)
    toxic = _features(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    # Confirmed texts stay in the unlabelled sample, since the class prior counts them.
    rest = _features(bounded_sample(docs.select("doc_id", "text"), "doc_id", max_unlabelled))
    return fit_positive_unlabelled(toxic, rest, float(np.clip(prior, 0.001, 0.9)))


def score_toxicity(docs: DataFrame, model: tuple[dict[int, float], float],
                   also: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, the ``also`` columns, score (0 to 1) and predicted (1 from 0.5 on).

    A null or empty text gets the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((*model, set(model[0])))

    def run(batches):
        (weights, bias, active), bins = shared.value, WordBins()
        for batch in batches:
            margins = np.array([bias + sum(map(weights.__getitem__, active & word_features(text, bins)))
                                for text in batch.pop("text")], float)
            batch["score"] = 1 / (1 + np.exp(-np.clip(margins, -40, 40)))
            yield batch.assign(predicted=(batch["score"] >= 0.5).astype(int))

    chosen = docs.select("doc_id", "text", *[c.alias(n) for n, c in (also or {}).items()])
    schema = ", ".join([*(f"`{n}` {t}" for n, t in chosen.drop("text").dtypes),
                        "score double", "predicted int"])
    return chosen.mapInPandas(lean(run), schema)
