"""Removal of repeated passages by distributed prefix doubling.

A passage is repeated if some string of ``length`` bytes starts at two places.  Texts
are cut into short phrases at positions that their local content selects, so equal
strings are cut alike.  Spark ranks phrases, then runs of two and of four, by sorting
pairs of ranks at growing offsets.  Positions whose run is unique drop out
after each round.  Runs of four lie within every repeated string, so all repeated
strings begin near a position that is left.  Those are compared byte by byte: first
all strings that start near such a position at once, and one by one only where
their surroundings differ.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.common import WORD_PATTERN, keep_counted, lean, mix64, stored, stored_by_key, utf8

LENGTH = 400
WORD_CODE = 4                                      # bytes that stand for a word
GRAM = 8
DOUBLINGS = 2
ROWS_AT_ONCE = 1 << 16                             # that a task holds before it hands them on
WORD = re.compile(WORD_PATTERN)
BASE = 0x9E3779B97F4A7C15                          # odd, so it has an inverse modulo 2**64


def _window(length: int) -> int:
    """Widest selection window that leaves four whole phrases in any string.

    A string holds the selections of ``length - window - GRAM + 2`` windows, and
    two successive ones are at most ``window`` apart.
    """
    runs = 1 << DOUBLINGS
    window = (length - GRAM + 1 + runs) // (runs + 1)
    while length - window - GRAM + 1 - (window - 1) <= (runs - 1) * window:
        window -= 1
    return window


def cut_positions(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected positions of a text, and the first and last string start each serves.

    The window that begins at a string's start selects the position serving it: the
    smallest hash of ``GRAM`` bytes, the rightmost on ties.
    """
    window = _window(length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    grams = data.astype(np.uint64)
    for shift in (1, 2, 4):
        grams = (grams[:-shift] << np.uint64(8 * shift)) | grams[shift:]
    places = np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64)
    least = (mix64(grams) & np.uint64(0xFFFFFFFF00000000)) | places
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = np.int64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    return chosen[first], first, np.minimum(last, len(data) - length)


def word_codes(text) -> bytes:
    """A text with each word as a hash of ``WORD_CODE`` bytes, to measure passages in words."""
    return b"".join(map(xxhash.xxh32_digest, utf8(text).split()))


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows as data frames of at most ``ROWS_AT_ONCE`` rows."""
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(part, columns=columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """With ``_doc``, a hash of id and text, so that ids may repeat or be missing.

    Notes are joined to the texts three times; stored by ``_doc``, the texts are shuffled once.
    """
    return stored_by_key(docs.withColumn("_doc", F.xxhash64("doc_id", "text")), "_doc")


def _phrases(texts: DataFrame, length: int, code: Callable) -> DataFrame:
    """Every phrase of every text: _doc, place (its number in the text), rank (a hash)."""
    def run(batches):
        powers = inverses = np.ones(1, np.uint64)
        ids, places, names, size = [], [], [], 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame({"_doc": np.concatenate(ids), "place": np.concatenate(places),
                                 "rank": np.concatenate(names).view(np.int64)})

        for batch in batches:
            for doc, text in zip(batch["_doc"], batch["text"]):
                data = np.frombuffer(code(text), np.uint8)
                cuts, _, _ = cut_positions(data, length)
                if len(cuts) < 2:
                    continue
                if len(powers) < len(data):
                    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(2 * len(data), x, np.uint64)))
                                        for x in (BASE, pow(BASE, -1, 1 << 64)))
                # Hash of the bytes from a to b: their weighted sum, shifted back by a places.
                sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:len(data)]))
                start, end = cuts[:-1], cuts[1:]
                names.append(mix64((sums[end] - sums[start]) * inverses[start]) ^ (end - start).astype(np.uint64))
                ids.append(np.full(len(start), doc, np.int64))
                places.append(np.arange(len(start)))
                size += len(start)
                if size >= ROWS_AT_ONCE:
                    yield frame()
                    ids, places, names, size = [], [], [], 0
        if ids:
            yield frame()

    return texts.mapInPandas(lean(run), "_doc long, place int, rank long")


def _repeated(ranked: DataFrame) -> DataFrame:
    """Positions whose rank another position has too."""
    shared = stored(ranked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1"))
    return keep_counted(ranked, shared, "rank", "_doc")


def repeated_runs(texts: DataFrame, length: int = LENGTH, code: Callable = utf8) -> DataFrame:
    """Positions (_doc, place) at which a run of four phrases begins that also begins elsewhere."""
    ranked = _repeated(_phrases(texts, length, code))
    for turn in range(DOUBLINGS):
        offset = 1 << turn
        ahead = Window.partitionBy("_doc").orderBy("place").rangeBetween(offset, offset)
        pairs = stored(ranked.withColumn("next", F.first("rank").over(ahead)).where("next is not null")
                       .select("_doc", "place", F.xxhash64("rank", "next").alias("rank")))
        ranked = _repeated(pairs)
    return ranked


def _with_notes(docs: DataFrame, notes: DataFrame, how: str = "inner") -> DataFrame:
    """Documents with the notes (structs) collected for each, as ``_notes``."""
    return docs.join(notes.groupBy("_doc").agg(F.collect_set("note").alias("_notes")), "_doc", how)


def repeated_spans(texts: DataFrame, length: int = LENGTH, code: Callable = utf8) -> DataFrame:
    """_doc, start and count of string starts whose ``length`` bytes recur anywhere.

    ``code`` turns a text into the bytes that are compared.
    """
    core = length - _window(length) + 1            # bytes that all strings served by a position share

    def whole(batches):
        for batch in batches:
            for doc, text, places in zip(batch["_doc"], batch["text"], batch["_notes"]):
                data = code(text)
                cuts, first, last = cut_positions(np.frombuffer(data, np.uint8), length)
                for place in places:
                    cut, start, end = int(cuts[place]), int(first[place]), int(last[place])
                    if start <= end:
                        yield (doc, xxhash.xxh3_64_intdigest(data[cut:cut + core]) - (1 << 63),
                               start, end - start + 1, xxhash.xxh3_128_digest(data[start:end + length]))

    def single(batches):
        for batch in batches:
            for doc, text, notes in zip(batch["_doc"], batch["text"], batch["_notes"]):
                data = code(text)
                for note in notes:
                    for start in range(note["start"], note["start"] + note["count"]):
                        yield doc, start, note["lone"], xxhash.xxh3_128_digest(data[start:start + length])

    marked = _with_notes(texts, repeated_runs(texts, length, code).select("_doc", F.col("place").alias("note")))
    near = stored(marked.mapInPandas(
        lean(lambda batches: _frames(whole(batches), ["_doc", "core", "start", "count", "content"])),
        "_doc long, core long, start int, count int, content binary"))
    kinds = stored(near.groupBy("core", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("_doc", "start", "count")).alias("one")))
    again = kinds.where("n > 1").groupBy("content").agg(F.sum("n").alias("n"))
    alike = keep_counted(near, again, "content", "_doc").select("_doc", "start", "count")
    # One of each kind is enough to find what differing surroundings share.
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    open_ = kinds.join(mixed, "core").select("one.*", (F.col("n") == 1).alias("lone"))
    notes = open_.select("_doc", F.struct("start", "count", "lone").alias("note"))
    strings = stored(_with_notes(texts, notes).mapInPandas(
        lean(lambda batches: _frames(single(batches), ["_doc", "start", "lone", "content"])),
        "_doc long, start int, lone boolean, content binary"))
    again = stored(strings.groupBy("content").agg(F.count("*").alias("n")).where("n > 1"))
    singles = (keep_counted(strings.where("lone"), again, "content", "_doc")
               .select("_doc", "start", F.lit(1).alias("count")))
    return alike.union(singles)


def _covered(size: int, notes, length: int) -> np.ndarray:
    """Mask of the bytes that repeated strings cover."""
    change = np.zeros(size + 1, np.int64)
    for note in notes if notes is not None else ():
        change[min(note["start"], size)] += 1
        change[min(note["start"] + note["count"] - 1 + length, size)] -= 1
    return np.cumsum(change[:-1]) > 0


def _with_spans(docs: DataFrame, length: int, code: Callable = utf8) -> DataFrame:
    keyed = _keyed(docs)
    spans = repeated_spans(keyed.select("_doc", "text"), length, code).select("_doc", F.struct("start", "count").alias("note"))
    return _with_notes(keyed, spans, "left")


def without_repeated_words(docs: DataFrame, words: int = 51) -> DataFrame:
    """The documents, all columns kept, without passages of ``words`` words that recur anywhere.

    A word goes if it lies in a run of ``words`` words that also begins elsewhere,
    however long they are and whatever white space parts them.  The white space after
    a removed word goes too.  A null text stays null.
    """
    def cut(text: str, notes) -> str:
        starts = [word.start() for word in WORD.finditer(text)]
        # Only strings that start with a whole word count.
        whole = [(-(-n["start"] // WORD_CODE), (n["start"] + n["count"] - 1) // WORD_CODE) for n in notes]
        covered = _covered(len(starts), [{"start": a, "count": b - a + 1} for a, b in whole if a <= b], words)
        ends = [*starts[1:], len(text)]
        return text[:starts[0]] + "".join(text[a:b] for a, b, gone in zip(starts, ends, covered) if not gone)

    def run(batches):
        for batch in batches:
            texts = [cut(text, notes) if notes else text for text, notes in zip(
                batch.column("text").to_pylist(), batch.column("_notes").to_pylist())]
            kept = batch.drop_columns(["_notes"])
            yield kept.set_column(kept.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return _with_spans(docs, words * WORD_CODE, word_codes).select(*docs.columns, "_notes").mapInArrow(lean(run), docs.schema)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, all columns kept, with repeated passages cut from ``text``.

    Bytes go as in :func:`removal_report`; what is left of a character cut in
    half goes too.  A null text stays null.
    """
    def run(batches):
        for batch in batches:
            texts = []
            for text, notes in zip(batch.column("text").to_pylist(), batch.column("_notes").to_pylist()):
                if notes:
                    data = np.frombuffer(utf8(text), np.uint8)
                    text = data[~_covered(len(data), notes, length)].tobytes().decode("utf-8", "ignore")
                texts.append(text)
            kept = batch.drop_columns(["_notes"])
            yield kept.set_column(kept.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    marked = _with_spans(docs, length).select(*docs.columns, "_notes")
    return marked.mapInArrow(lean(run), docs.schema)


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every text.

    Removes every byte covered by a ``length``-byte string that also starts anywhere
    else, judged on the input.  Null and short texts lose nothing.  A repeated row
    repeats all its strings; ids may repeat or be missing.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for text, notes in zip(batch["text"], batch["_notes"]):
                data = np.frombuffer(utf8(text), np.uint8)
                covered = _covered(len(data), notes, length)
                spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                rows.append((len(data), int(covered.sum()), spans,
                             hashlib.sha256(data[~covered].tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"]).assign(
                doc_id=batch["doc_id"].astype("Int64").values)

    return _with_spans(docs.select("doc_id", "text"), length).drop("_doc").mapInPandas(
        lean(run), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
