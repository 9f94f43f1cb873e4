"""Quality rules learned as gradient-boosted trees over document statistics.

Statistics of every text (length, symbols, repeated lines and words, character
shares) feed trees fitted to quality labels.  Chosen statistics are monotonic:
more of them can never raise the score.  The fitted trees are flattened into
node arrays, which score a whole batch with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import bounded_sample, mix64, stored, utf8

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
          "capital_share", "digit_share", "mark_share", "period_share"]
# A text with more symbols, repeats, capitals or exclamation marks is never better.
MONOTONIC = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
             "capital_share": -1, "mark_share": -1}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 50_000


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = mix64(mix64(mix64(ids[:-2]) + ids[1:-1]) + ids[2:])
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def text_statistics(text) -> tuple:
    """Values of ``COUNTS`` and ``SHARES`` for one text."""
    data = utf8(text)
    words = data.split()
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    continuation = int(byte_counts[0x80:0xC0].sum())
    blanks = int(byte_counts[9:14].sum() + byte_counts[32])
    chars = len(data) - continuation - blanks
    symbols = int(byte_counts[list(SYMBOLS)].sum())
    lines = [line for line in data.split(b"\n") if line.split()] if words else []
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    per_char, per_word = 1 / max(1, chars), 1 / max(1, len(words))
    return (len(words), chars, symbols, dup_lines, repeats,
            np.log1p(len(words)), chars * per_word, symbols * per_char,
            dup_lines / max(1, len(lines)), repeats * per_word,
            byte_counts[65:91].sum() * per_char, byte_counts[48:58].sum() * per_char,
            byte_counts[33] * per_char, byte_counts[46] * per_char)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and shares of every text; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            rows = [text_statistics(text) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=[*COUNTS, *SHARES])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").values)

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS),
                        *(f"{c} double" for c in SHARES)])
    return docs.select("doc_id", "text").mapInPandas(run, schema)


@dataclass
class Trees:
    """Boosted trees as node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        nodes = np.tile(self.roots, (len(rows), 1))
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            goes_left = rows[at, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return 1 / (1 + np.exp(-(self.base + self.value[nodes].sum(axis=1))))


def fit_trees(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, rounds: int = 40,
              depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0,
              least: int = 10) -> Trees:
    """Fit logistic-loss boosted trees with second-order leaf values.

    ``signs`` holds +1, -1 or 0 per feature: its effect must rise, fall, or is
    free.  A constrained split keeps its leaf values in order, and the value
    between them bounds everything below either side.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else
             np.zeros(0) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1)
    nodes: list[list[float]] = []                  # feature, threshold, left, right, value
    margin, roots = np.full(len(rows), base), []

    def leaf(total_g, total_h, low, high):
        return float(np.clip(-total_g / (total_h + ridge), low, high))

    def grow(members, gradient, hessian, level, low, high) -> int:
        index = len(nodes)
        g, h = gradient[members].sum(), hessian[members].sum()
        nodes.append([0, 0.0, index, index, rate * leaf(g, h, low, high)])
        best = (1e-6, None)
        for f in range(rows.shape[1]) if level else ():
            width = len(edges[f]) + 1
            of = binned[members, f]
            gl, hl = (np.cumsum(np.bincount(of, x[members], width))[:-1] for x in (gradient, hessian))
            nl = np.cumsum(np.bincount(of, minlength=width))[:-1]
            a, b = (np.clip(-x / (y + ridge), low, high) for x, y in ((gl, hl), (g - gl, h - hl)))
            gain = -(gl * a + 0.5 * (hl + ridge) * a * a + (g - gl) * b
                     + 0.5 * (h - hl + ridge) * b * b)
            value = leaf(g, h, low, high)
            gain += g * value + 0.5 * (h + ridge) * value * value
            gain[(nl < least) | (len(members) - nl < least) | (signs[f] * (b - a) < 0)] = -np.inf
            if len(gain) and gain.max() > best[0]:
                cut = int(gain.argmax())
                best = (gain[cut], (f, cut, a[cut], b[cut]))
        if best[1] is not None:
            f, cut, a, b = best[1]
            middle = (a + b) / 2
            below = binned[members, f] <= cut
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[int(signs[f])]
            left = grow(members[below], gradient, hessian, level - 1, *bounds[0])
            right = grow(members[~below], gradient, hessian, level - 1, *bounds[1])
            nodes[index][:4] = [f, edges[f][cut], left, right]
        return index

    for _ in range(rounds if len(rows) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(rows)), p - labels, p * (1 - p), depth, -np.inf, np.inf))
        at = np.full(len(rows), roots[-1])
        table = np.array(nodes)
        for _ in range(depth):
            goes_left = rows[np.arange(len(rows)), table[at, 0].astype(int)] <= table[at, 1]
            at = np.where(goes_left, table[at, 2], table[at, 3]).astype(int)
        margin = margin + table[at, 4]
    table = np.array(nodes).reshape(-1, 5)
    whole = lambda column: table[:, column].astype(np.int64)
    return Trees(whole(0), table[:, 1], whole(2), whole(3), table[:, 4],
                 np.array(roots, np.int64), depth, base)


def learn_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees for ``labels`` (doc_id, quality) from a hashed sample of about ``max_rows`` labelled documents."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality is not null")
    known = statistics.select("doc_id", *SHARES).join(marks, "doc_id")
    sample = bounded_sample(known, "doc_id", max_rows).toArrow().to_pandas().sort_values(["doc_id", *SHARES])
    signs = np.array([MONOTONIC.get(name, 0) for name in SHARES])
    return fit_trees(sample[SHARES].to_numpy(float), sample["quality"].to_numpy(float), signs)


def judge_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                  threshold: float = 0.5) -> DataFrame:
    """Verdict on every text: doc_id, the counts, base_failed, quality, kept.

    ``labels`` has doc_id and quality (1 good, 0 poor; a null teaches nothing).
    Trees are fitted on a hashed sample of about ``max_rows`` labelled documents.
    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows, so null and empty texts fail it; such texts are never
    kept.  Without labels every other text is kept.  Repeated rows are judged each.
    """
    statistics = stored(document_statistics(docs))
    return apply_quality(statistics, learn_quality(statistics, labels, max_rows), threshold)


def apply_quality(statistics: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """Verdicts of :func:`judge_quality` from ``document_statistics`` and fitted trees."""
    shared = statistics.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in batches:
            score = shared.value.scores(batch[SHARES].to_numpy(float))
            failed = ((batch["n_words"] < MIN_WORDS)
                      | (100 * batch["n_repeat_words"] > MAX_REPEAT_PERCENT * batch["n_words"]))
            out = batch[["doc_id", *COUNTS]].assign(base_failed=failed, quality=score)
            yield out.assign(kept=~failed & (score >= threshold))

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean",
                        "quality double", "kept boolean"])
    return statistics.mapInPandas(run, schema)
