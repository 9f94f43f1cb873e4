"""SimHash classes against a comparison of all pairs; all texts are made up."""

import random

import numpy as np
import xxhash

from clientele.llm import simhash
from clientele.llm.simhash import AnchorCode, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, print string, anchor string"


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(prints, ids):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    known = lambda l: [i for i, x in zip(ids, label) if x == l and i is not None]
    return [min(known(l), default=None) for l in label]


def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdéß", k=5)) for _ in range(800)]
    out = [None, "", " \t ", "one", "ONE", "one two", "a b c", "É é", "ab " * 90_000]
    for _ in range(12):
        start = rng.choices(words, k=rng.choice([5, 80, 900]))
        out.append(" ".join(start))
        for _ in range(6):
            start = list(start)
            start[rng.randrange(len(start))] = rng.choice(words)
            out.append("  ".join(start))
    return out


def test_every_pair_meets_at_a_home():
    rng, code = np.random.default_rng(4), AnchorCode()
    values = rng.integers(0, 1 << 62, 300)
    for bits in (0, 1, 2):
        other = values.copy()
        for _ in range(bits):
            other ^= 1 << rng.integers(0, 64, len(values)).astype(np.int64)
        places, anchors, home = code.anchors(values)
        visited = {(p, a) for p, a in zip(places, anchors)}
        assert sorted(places[home]) == list(range(len(values)))
        places, anchors, home = code.anchors(other)
        assert all((p, a) in visited for p, a in zip(places[home], anchors[home]))


def test_classes_equal_all_pairs(spark, monkeypatch):
    rows = [(None if i % 11 == 5 else i, t, "x", "y") for i, t in enumerate(texts())]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    prints = [slow_fingerprint(r[1]) for r in rows]
    assert prints == [fingerprint(r[1]) for r in rows]
    expected = sorted(zip([r[0] for r in rows], [f"{p:016x}" for p in prints], classes(prints, [r[0] for r in rows])),
                      key=str)
    for crowd in (simhash.CROWD, 1):               # by pairs, and as one crowd
        monkeypatch.setattr(simhash, "CROWD", crowd)
        assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == expected
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
