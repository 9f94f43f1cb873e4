"""Language-model scores by prediction from partial matches (PPM).

A trie of byte contexts holds how often each byte followed each context of up
to five bytes, counted over all training text.  A byte is coded in the longest
context that knows it.  Each context left on the way costs its escape
probability, and the bytes it knows are excluded from the shorter context's
distribution.  Since the counts are fixed, scores are worked out once per
gram (a context and the byte after it), in Spark.  The most frequent grams reach
every task with their scores and all others are joined to the texts that hold them,
so the trie may grow with the training text without bound.

A unigram word model with add-one smoothing serves as the baseline.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.common import Tally, stored, utf8

ORDER = 5
EDGE = 0xFF                                        # never occurs in UTF-8: text start and end
MAX_COMMON_GRAMS = 2_000_000                       # grams whose scores travel to every task
MAX_COMMON_WORDS = 200_000                         # words whose counts travel to every task
CHUNK_BYTES = 1 << 19


def byte_grams(texts: list[bytes]) -> np.ndarray:
    """Key of the last ``ORDER`` bytes and the next one, at every byte and text end."""
    joined = bytes([EDGE]) * ORDER + (bytes([EDGE]) * (ORDER + 1)).join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)[:len(joined) - ORDER].astype(np.int64)
    keys = data[:len(data) - ORDER].copy()
    for shift in range(1, ORDER + 1):
        keys = (keys << 8) | data[shift:len(data) - ORDER + shift]
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + ORDER + 1)])[:-1]
    wanted = np.ones(len(keys), bool)              # drop windows that only pad the next text
    for shift in range(1, ORDER + 1):
        pads = (starts + lengths + shift)
        wanted[pads[pads < len(keys)]] = False
    return keys[wanted]


def chunks(texts: list[bytes], size: int = CHUNK_BYTES):
    """Runs of texts of about ``size`` bytes together."""
    group, total = [], 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


class KeyTable:
    """Read-only hash table from integer keys to values, looked up array-wise.

    Only the entries are pickled; each process builds its table when it needs it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.entries = keys, values
        self.bits = 0

    def __getstate__(self):
        return {"entries": self.entries, "bits": 0}

    def _build(self) -> None:
        keys, values = self.entries
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slots[left]] == -1
            taken, first = np.unique(slots[left[free]], return_index=True)
            placed = left[free][first]
            self.keys[taken], self.values[taken] = keys[placed], values[placed]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mask of the keys found, and their values (0 elsewhere)."""
        if not self.bits:
            self._build()
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = seen == keys
        open_ = np.flatnonzero(~found & (seen != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            seen = self.keys[slots[open_]]
            found[open_] = seen == keys[open_]
            open_ = open_[(seen != keys[open_]) & (seen != -1)]
        return found, np.where(found, self.values[slots], 0.0)


def score_grams(counts: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each gram, given the bytes before it.

    ``counts`` has for each gram ``n``, how often it occurs in training (0
    if it is only to be scored), and ``uses``.  Returns gram, n, uses and score.
    Goes from the shortest context to the longest; a context is followed by 256
    different bytes at most, and so many contexts share the next shorter one.
    """
    scores = None
    context = Window.partitionBy("context")
    known = F.col("n") > 0
    for length in range(ORDER + 1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
        level = level.withColumn("context", F.shiftright("gram", 8))
        if scores is None:
            level = level.withColumns({"below": F.lit(1 / 256), "shorter": F.lit(-float(np.log10(256)))})
        else:
            level = level.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))).join(
                scores.select(F.col("gram").alias("end"), F.col("chance").alias("below"),
                              F.col("score").alias("shorter")), "end")
        level = level.withColumns({"distinct": F.count_if(known).over(context),
                                   "excluded": F.sum(F.when(known, F.col("below")).otherwise(0.0)).over(context),
                                   "total": F.sum("n").over(context)})
        total = F.col("total") + F.col("distinct")
        leaving = F.when(F.col("distinct") > 0, F.log10(
            F.col("distinct") / total / F.greatest(1 - F.col("excluded"), F.lit(1e-9)))).otherwise(0.0)
        level = level.withColumn("chance", F.when(known, F.col("n") / total).otherwise(0.0))
        scores = level.select("gram", "n", "uses", "chance", F.when(known, F.log10("chance"))
                              .otherwise(leaving + F.col("shorter")).alias("score"))
    return scores.drop("chance")


def frequent_from(counts: DataFrame, rows: int, n: str = "n") -> int:
    """Smallest power of two that at most ``rows`` of the counts ``n`` reach."""
    sizes = (counts.groupBy(F.length(F.bin(n)).alias("bits")).count()
             .orderBy(F.desc("bits")).collect())
    least, total = 1 << 62, 0
    for size in sizes:
        total += size["count"]
        if total > rows:
            break
        least = 1 << (size["bits"] - 1)
    return least


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each byte followed each context, over all texts: gram, n."""
    def run(batches):
        tally = Tally()
        for batch in batches:
            for group in chunks([utf8(t).lower() for t in batch["text"]]):
                tally.add(*np.unique(byte_grams(group), return_counts=True))
        grams, counts = tally.merged()
        yield pd.DataFrame({"gram": grams, "n": counts})

    return docs.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame, flush: int = 1_000_000) -> DataFrame:
    """How often each lower-cased word occurs over all texts: word, n."""
    def run(batches):
        tally: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                tally.update(utf8(text).lower().split())
                if len(tally) > flush:
                    yield pd.DataFrame({"word": list(tally), "n": list(tally.values())})
                    tally.clear()
        yield pd.DataFrame({"word": list(tally), "n": list(tally.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame,
                also: dict[str, Column] | None = None) -> DataFrame:
    """log10 probability of every text under both models learned from ``training``.

    Returns doc_id, the ``also`` columns, n_tokens and n_known (words and one
    end per text; known ones occur in training), train_tokens, base_score and
    score.  A-Z count as lower case.  A null text counts as empty: it has an end
    only.  Rows that repeat a doc_id are scored as one document.  With no
    training text all bytes are equally likely.

    Counts of the most frequent words and scores of the most frequent grams reach
    every task; all others are joined, so vocabulary and trie may grow without bound.
    """
    learned = count_grams(training).withColumn("uses", F.lit(0).cast("long"))
    wanted = count_grams(docs).select("gram", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses"))
    grams = stored(score_grams(stored(learned.union(wanted))).where("uses > 0"))
    often = frequent_from(grams, MAX_COMMON_GRAMS, "uses")
    common = grams.where(F.col("uses") >= often).select("gram", "score").toArrow().to_pandas()
    model = KeyTable(common["gram"].to_numpy(np.int64), common["score"].to_numpy(float))
    words = stored(count_words(training))
    texts = training.count()
    size, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = size + (texts > 0), tokens + texts
    least = frequent_from(words, MAX_COMMON_WORDS)
    table = words.where(F.col("n") >= least).toArrow().to_pandas()
    counts = dict(zip(map(bytes, table["word"]), np.log10(table["n"].to_numpy(float) + 1).tolist()))
    shared = docs.sparkSession.sparkContext.broadcast((model, counts))
    extra = list(also or {})
    end = float(np.log10(texts + 1))

    def run(batches):
        model, counts = shared.value
        for batch in batches:
            texts = [utf8(t).lower() for t in batch.pop("text")]
            rows = []
            for text in texts:
                words = text.split()
                rare = [w for w in words if w not in counts]
                known = sum(counts[w] for w in words if w in counts) if len(rare) < len(words) else 0.0
                rows.append((len(words) + 1, len(words) - len(rare), end + known, rare))
            scores, rare_grams = [], []
            for group in chunks(texts):
                grams = byte_grams(group)
                found, values = model.look_up(grams)
                starts = np.cumsum([0, *(len(t) + 1 for t in group[:-1])])
                scores.append(np.add.reduceat(values, starts))
                missing = np.flatnonzero(~found)
                rare_grams += np.split(grams[missing], np.searchsorted(missing, starts[1:]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_common", "log_counts", "rare"], index=batch.index)
            yield pd.concat([batch, out], axis=1).assign(
                score=np.concatenate([*scores, np.zeros(0)]), rare_grams=rare_grams)

    chosen = docs.select("doc_id", "text", *[c.alias(n) for n, c in (also or {}).items()])
    schema = ", ".join([*(f"`{n}` {t}" for n, t in chosen.drop("text").dtypes), "n_tokens long",
                        "n_common long", "log_counts double", "rare array<binary>", "score double", "rare_grams array<long>"])
    scored = stored(chosen.mapInPandas(run, schema))
    rare_words = (scored.select("doc_id", F.explode("rare").alias("word"))
                  .join(words.where(F.col("n") < least), "word")
                  .select("doc_id", F.lit(1).alias("n_common"), F.log10(F.col("n") + 1.0).alias("log_counts")))
    rare_grams = (scored.select("doc_id", F.explode("rare_grams").alias("gram"))
                  .join(grams.where(F.col("uses") < often).select("gram", "score"), "gram").select("doc_id", "score"))
    whole = (scored.drop("rare", "rare_grams").withColumn("ends", F.lit(1))
             .unionByName(rare_words, allowMissingColumns=True).unionByName(rare_grams, allowMissingColumns=True)
             .groupBy("doc_id").agg(
                 *[F.first(c, ignorenulls=True).alias(c) for c in extra],
                 *[F.sum(c).alias(c) for c in ("n_tokens", "n_common", "log_counts", "score", "ends")]))
    known = F.col("n_common") + (F.col("ends") if texts else F.lit(0))
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return whole.select(
        "doc_id", *extra, "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")
