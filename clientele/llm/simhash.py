"""Near duplicates by 64-bit SimHash fingerprints that differ in at most two bits.

Fingerprints are compared at anchors, the words of a covering code: two Golay codes
side by side, which reach every value of 46 bits within three bits per code.  A
fingerprint is at home at the one anchor in that reach.  It is also sent to every
anchor at which a fingerprint two bits away can be at home.  So two similar
fingerprints always meet at the home of either.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import join_by_size, lean, stored, utf8
from clientele.llm.components import components

GRAM = 3                                           # words per shingle
APART = 2                                          # bits in which linked fingerprints may differ
SEED = 42
CODE_BITS, CODE_REACH, CHECK_BITS = 23, 3, 11      # of the binary Golay code
GENERATOR = 0b101011100011                         # its generator polynomial
CROWD = 128                                        # fingerprints at an anchor that are compared pair by pair


def fingerprint(text) -> int:
    """SimHash over the word shingles of a text, A-Z in lower case; 0 without words.

    A bit is set if it is set in more than half of the shingles' hashes.  Repeated
    shingles count each time; a text with fewer words is one shingle.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    count = max(1, len(words) - GRAM + 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(GRAM)])) if len(words) >= GRAM else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - counts.cumsum() + counts, counts)


class AnchorCode:
    """Finds the anchors of fingerprints.

    ``patterns`` holds the differences of up to five bits from an anchor, by the
    check bits (syndrome) they leave and then by how many bits they exceed the reach.
    """

    def __init__(self):
        checks = [1 << bit for bit in range(CHECK_BITS)]
        for _ in range(CHECK_BITS, CODE_BITS):
            shifted = checks[-1] << 1
            checks.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
        self.checks = np.array(checks)
        found = []
        for weight in range(CODE_REACH + APART + 1):
            bits = np.array(list(combinations(range(CODE_BITS), weight)), np.int64).reshape(comb(CODE_BITS, weight), weight)
            found.append(np.stack([np.bitwise_xor.reduce(self.checks[bits], axis=1),
                                   np.full(len(bits), max(0, weight - CODE_REACH)), (1 << bits).sum(axis=1)]))
        syndromes, excess, patterns = np.concatenate(found, axis=1)
        order = np.lexsort((patterns, excess, syndromes))
        self.patterns, self.excess = patterns[order], excess[order]
        self.starts = np.searchsorted(syndromes[order], np.arange(1 << CHECK_BITS))
        # How many patterns of a syndrome exceed the reach by up to 0, 1 and 2 bits.
        self.upto = np.stack([np.bincount(syndromes[excess <= e], minlength=1 << CHECK_BITS)
                              for e in range(APART + 1)])

    def _near(self, values: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``values``, code word and excess for all code words within reach plus ``allowed``."""
        syndromes = np.zeros(len(values), np.int64)
        for bit, check in enumerate(self.checks):
            syndromes ^= ((values >> bit) & 1) * check
        counts = self.upto[allowed, syndromes]
        found = _spread(self.starts[syndromes], counts)
        places = np.repeat(np.arange(len(values)), counts)
        return places, values[places] ^ self.patterns[found], self.excess[found]

    def anchors(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``fingerprints``, anchor, and whether it is the fingerprint's home."""
        mask = (1 << CODE_BITS) - 1
        first, low, used = self._near(fingerprints & mask, np.full(len(fingerprints), APART))
        rest = (fingerprints[first] >> CODE_BITS) & mask
        second, high, more = self._near(rest, APART - used)
        return first[second], (high << CODE_BITS) | low[second], used[second] + more == 0


def _at_anchors(prints: DataFrame) -> DataFrame:
    """anchor, print and home for each distinct fingerprint at each of its anchors."""
    def run(batches):
        code = AnchorCode()
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            for start in range(0, len(values), 2048):
                block = values[start:start + 2048]
                places, anchors, home = code.anchors(block)
                yield pd.DataFrame({"anchor": anchors, "print": block[places], "home": home})

    return prints.select("print").mapInPandas(lean(run), "anchor long, print long, home boolean")


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart."""
    visits = _at_anchors(prints)
    homes = stored(visits.where("home").select("anchor").distinct())
    visits = stored(join_by_size(visits, homes, "anchor", "left_semi", 16))
    crowded = stored(visits.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"))
    few = stored(join_by_size(visits, crowded, "anchor", "left_anti", 16))
    pairs = (few.where("home").select("anchor", F.col("print").alias("a"))
             .join(few.select("anchor", F.col("print").alias("b")), "anchor")
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= APART)))
    # Two fingerprints are two bits apart just if both are within one bit of a third value, and
    # no such value has more than 65 neighbours.  So crowds are linked without comparing all pairs.
    crowd = join_by_size(visits, crowded, "anchor", "left_semi", 16).select("print").distinct()
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)),
                          lambda bit: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    between = crowd.select("print", F.explode(F.concat(F.array("print"), flipped)).alias("between"))
    met = between.groupBy("between").agg(F.min("print").alias("a"), F.collect_list("print").alias("all"))
    stars = met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b")
    return pairs.select("a", "b").union(stars)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents link if their fingerprints differ in at most two bits; component_id is
    the smallest doc_id that links reach, null if none of them has one.  Null, empty
    and wordless texts have fingerprint 0 and link like any other.  Repeated rows are
    returned each.
    """
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(text) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": values.view(np.int64)})

    found = stored(docs.select("doc_id", "text").mapInPandas(lean(run), "doc_id long, print long"))
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    classes = components(_links(prints)).select(F.col("node").alias("print"), "component")
    classes = stored(join_by_size(prints, classes, "print", "left", 32)
                     .withColumn("component", F.coalesce("component", "print")))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = join_by_size(classes.select("print", "component"), named, "component", "inner", 32)
    return join_by_size(found, stored(named.select("print", "component_id")), "print", "inner", 32).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
