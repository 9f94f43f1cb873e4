"""Exact Jaccard join of documents on word n-grams, by grouped prefixes.

Each document is the set of its distinct word n-grams.  In a shared order with rare
n-grams first, two similar sets must have one in common among their first few,
the prefix.  Documents with identical prefixes and size form one group, and only one
prefix per group enters the search.  Groups that share a prefix n-gram are
expanded to their members, whose sets are compared in full.

The result is the connected classes of similar documents.  So pairs within a class
need not all be listed: members of a candidate bucket are first compared with one
head, and only members still in different classes are compared with each other.

Tables that grow with the documents are merged at every size, not broadcast, so that
shuffles don't jump at a certain size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import join_by_size, lean, mix64, stored, utf8
from clientele.llm.components import components

BLOCKS, BLOCK_BINS = 4096, 1024                    # frequency bins of the n-gram order
SKETCH_BITS = 1024
CACHE_ENTRIES = 250_000                            # words per task, up to about 35 MB
FACTOR = np.uint64(0x9E3779B97F4A7C15)             # odd: combines word hashes in order


class WordHashes(dict):
    """Hashes of words; each task has its own, so that no memory outlives it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text, gram: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text, A-Z in lower case.

    A text with fewer words is one n-gram; without words there is none.
    """
    words = utf8(text).lower().split()
    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count = min(gram, len(words))
    if not count:
        return hashed
    total = np.full(len(words) - count + 1, count, np.uint64)
    for shift in range(count):
        total = total * FACTOR + hashed[shift:len(words) - count + 1 + shift]
    return np.unique(mix64(total))


def _bin_counts(docs: DataFrame, gram: int) -> np.ndarray:
    """How common the n-grams of each frequency bin are, as a quantile from 0 to 255.

    Every task sends one row per block of bins, whatever it has read.
    """
    def count(batches):
        bins, known = np.zeros(BLOCKS * BLOCK_BINS, np.int64), WordHashes()
        for batch in batches:
            for text in batch["text"]:
                np.add.at(bins, (shingles(text, gram, known) % np.uint64(len(bins))).astype(np.int64), 1)
        blocks = np.minimum(bins, 65535).astype("<u2").reshape(BLOCKS, BLOCK_BINS)
        yield pd.DataFrame({"block": np.arange(BLOCKS), "counts": [b.tobytes() for b in blocks]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u2").astype(np.int64) for c in rows["counts"])
        # Two bytes on a log scale keep the order, and the driver small.
        scaled = np.minimum(np.round(2048 * np.log2(1 + total)), 65535).astype("<u2")
        return pd.DataFrame({"block": rows["block"][:1], "counts": [scaled.tobytes()]})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInPandas(lean(count), schema).groupBy("block").applyInPandas(add, schema).toArrow().to_pandas()
    totals = np.zeros((BLOCKS, BLOCK_BINS), "<u2")
    for block, counts in zip(rows["block"], rows["counts"]):
        totals[block] = np.frombuffer(counts, "<u2")
    return _levels(totals)


def _levels(totals: np.ndarray) -> np.ndarray:
    """Rank of each bin's count among the bins in use, from 0 to 255."""
    bins = sum(np.bincount(block, minlength=65536) for block in totals)
    bins[0] = 0
    return ((np.cumsum(bins) - bins) * 255 // max(1, bins.sum())).astype(np.uint8)[totals.ravel()]


def _describe(docs: DataFrame, gram: int, percent: int) -> DataFrame:
    """doc_id, size, digest of the set, prefix and sketch of every document.

    The sketch holds the parity of the n-grams in each of ``SKETCH_BITS`` cells;
    two sets differ in at least as many n-grams as their sketches do in bits.
    """
    levels = docs.sparkSession.sparkContext.broadcast(_bin_counts(docs, gram))

    def run(batches):
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingles(text, gram, known)
                size = len(grams)
                level = levels.value[(grams % np.uint64(len(levels.value))).astype(np.int64)]
                order = (level.astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                length = size - -(-percent * size // 100) + 1 if size else 0
                prefix = np.sort(order)[:length]
                cells = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=SKETCH_BITS) & 1
                rows.append((size, xxhash.xxh3_128_digest(grams.tobytes()), prefix.view(np.int64),
                             np.packbits(cells.astype(np.uint8)).view(np.int64)))
            yield pd.DataFrame(rows, columns=["size", "digest", "prefix", "sketch"]).assign(
                doc_id=batch["doc_id"].values)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        lean(run), "doc_id long, size long, digest binary, prefix array<long>, sketch array<long>")


def _sets(docs: DataFrame, ids: DataFrame, gram: int) -> DataFrame:
    """The whole n-gram sets of the given documents: id, grams."""
    def run(batches):
        known = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "grams": [
                shingles(text, gram, known).view(np.int64) for text in batch["text"]]})

    wanted = join_by_size(docs.select("doc_id", "text"), ids.withColumnRenamed("id", "doc_id"),
                          "doc_id", "left_semi", 16)
    return wanted.mapInPandas(lean(run), "id long, grams array<long>").dropDuplicates(["id"])


def _may_link(percent: int, a: str, b: str) -> Column:
    """Necessary condition on sizes and sketches for two sets to be similar."""
    total = F.col(f"size_{a}") + F.col(f"size_{b}")
    apart = F.aggregate(F.zip_with(f"sketch_{a}", f"sketch_{b}", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda s, x: s + x)
    low, high = F.least(f"size_{a}", f"size_{b}"), F.greatest(f"size_{a}", f"size_{b}")
    return (100 * low >= percent * high) & (apart * (100 + percent) <= (100 - percent) * total)


def _renamed(df: DataFrame, end: str) -> DataFrame:
    return df.select(*[F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in df.columns])


def similar_classes(docs: DataFrame, gram: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link if they share at least ``percent`` of their joint n-grams;
    a component holds all documents that links connect and is named by the smallest
    doc_id.  Documents without words link with nothing.  Repeated rows are returned
    each; rows without a doc_id are left out.
    """
    facts = stored(_describe(docs, gram, percent).withColumn("group_key", F.xxhash64("size", "prefix")))
    # Equal sets first: one stands for all.
    same = [F.first(c).alias(c) for c in ("size", "group_key", "prefix", "sketch")]
    sets = stored(facts.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), *same))
    sketches = stored(sets.select("id", "size", "sketch", "group_key").dropDuplicates(["id"]))
    groups = stored(sets.groupBy("group_key").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members")))
    tokens = groups.select("group_key", F.explode("prefix").alias("token"))
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token"))
    found = tokens.join(shared.hint("merge"), "token")
    # Expand groups to members; members of one group share its key as well.
    own = groups.where("members > 1").select("group_key", F.col("group_key").alias("token"))
    buckets = stored(found.select("group_key", "token").union(own)
                     .join(sketches.select("group_key", "id").hint("merge"), "group_key").select("token", "id"))
    sketches = stored(sketches.drop("group_key").join(buckets.select("id").distinct().hint("merge"), "id", "left_semi"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar; only theirs are read."""
        pairs = stored(pairs)
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        whole = _sets(docs, ends, gram)
        both = pairs.join(_renamed(whole, "a"), "a").join(_renamed(whole, "b"), "b")
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        union = F.size("grams_a") + F.size("grams_b") - common
        return both.where(100 * common >= percent * union).select("a", "b")

    def with_heads(buckets: DataFrame, place: Column) -> DataFrame:
        """Links between the members of each bucket and the one that comes first."""
        heads = buckets.groupBy("token").agg(F.min(F.struct(place.alias("place"), "id")).alias("head"))
        pairs = (buckets.join(heads.hint("merge"), "token").select(F.col("id").alias("a"), F.col("head.id").alias("b"))
                 .where("a <> b").distinct())
        pairs = pairs.join(_renamed(sketches, "a").hint("merge"), "a").join(_renamed(sketches, "b").hint("merge"), "b")
        return stored(linked(pairs.where(_may_link(percent, "a", "b")).select("a", "b")))

    def unsettled(buckets: DataFrame, classes: DataFrame) -> DataFrame:
        """Buckets whose members are not yet all in one class, with the class of each."""
        placed = (buckets.select("token", "id").join(classes.hint("merge"), "id", "left")
                  .withColumn("class", F.coalesce("class", "id")))
        mixed = placed.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high"))
        return stored(placed.join(mixed.where("low < high").select("token"), "token"))

    links = with_heads(buckets, F.col("id"))
    near_first = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("class"))
    left = unsettled(buckets, near_first)
    links = links.union(with_heads(left, F.xxhash64("id")))
    labels = stored(components(links))
    left = unsettled(left, labels.select(F.col("node").alias("id"), F.col("component").alias("class")))
    rest = left.join(sketches, "id")
    pairs = (_renamed(rest, "a").join(_renamed(rest, "b"), F.col("token_a") == F.col("token_b"))
             .where((F.col("a") < F.col("b")) & (F.col("class_a") != F.col("class_b"))
                    & _may_link(percent, "a", "b")).select("a", "b").distinct())
    more = stored(linked(pairs))
    if not more.isEmpty():
        labels = stored(components(links.union(more)))

    named = sets.select("digest", "id").join(labels.withColumnRenamed("node", "id").hint("merge"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return facts.select("doc_id", "size", "digest").join(named.hint("merge"), "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
