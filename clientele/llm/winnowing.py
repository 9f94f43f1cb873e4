"""Document fingerprints by winnowing, in Spark SQL functions only.

Every run of ``GRAM`` words is hashed, and of each window of ``WINDOW`` successive
hashes the smallest is selected, the rightmost one on ties.  Two texts that share
GRAM + WINDOW - 1 words in a row are therefore sure to share a selected hash.
Positions are kept with the hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.common import join_by_size, stored

GRAM = 5
WINDOW = 4
BLANKS = r"[\x20\x09-\x0D]+"
LAST_PLACE = (1 << 32) - 1


def _joined(values: str, shift: int, combine) -> Column:
    """Each element combined with the one ``shift`` places on; the tail stays as it is."""
    return F.zip_with(values, F.slice(values, shift + 1, F.greatest(F.size(values), F.lit(1))), combine)


def _trimmed(values: str, span: int) -> Column:
    """Without the last ``span`` - 1 elements, which lack successors; keeps one at least."""
    return F.slice(values, 1, F.greatest(F.size(values) - (span - 1), F.lit(1)))


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the selected hashes of a text as an array of longs.

    Each holds the hash in its upper half and counts positions down in the
    lower half, so the minimum prefers the rightmost of equal hashes.  A text
    with fewer words than a gram is one gram; one without words, or null, has
    an empty fingerprint.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
    pair = lambda a, b: F.xxhash64(a, b)
    smaller = lambda a, b: F.least(a, b)
    packed = lambda h, i: F.shiftleft(h.bitwiseAND(F.lit(0x7FFFFFFF)), 32) + (F.lit(LAST_PLACE) - i)
    steps = [F.transform(words, lambda w: F.xxhash64(w)),
             # Two, four, then five words: one more overlapping pair of fours.
             _joined(name, 1, pair), _joined(name, 2, pair), _joined(name, 1, pair),
             _trimmed(name, GRAM), F.transform(name, packed),
             *[_joined(name, 1 << i, smaller) for i in range(WINDOW.bit_length() - 1)],
             _trimmed(name, WINDOW), F.array_distinct(name)]
    return reduce(lambda frame, step: frame.withColumn(name, step), steps, df)


def hashes(fingerprint: str) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32)))


def likeness(left: str, right: str) -> Column:
    """Shared hashes over all hashes of two hash sets; 1 if both are empty."""
    shared = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - shared
    return F.when(either == 0, 1.0).otherwise(shared / F.greatest(either, F.lit(1)))


def as_text(fingerprint: str) -> Column:
    """Fingerprint as ``hash@position`` terms, positions counted in words from 0."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32))), F.lit("@"),
        (F.lit(LAST_PLACE) - x.bitwiseAND(F.lit(LAST_PLACE))).cast("string"))), " ")


def following(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and next_id, the next document by descending id, in a circle.

    Ids are dealt out by range and followed within each range; a table with one
    row per range links the ends.
    """
    count = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ids = stored(docs.where("doc_id is not null")
                 .select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
                 .repartitionByRange(count, F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    firsts = ids.groupBy("part").agg(F.max("doc_id").alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("first"))
    top = F.max("first").over(Window.partitionBy(F.lit(0)))
    ends = firsts.select("part", F.coalesce(F.lead("first").over(order), top).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return stored(ids.withColumn("next_id", inside).join(F.broadcast(ends), "part")
                  .select("doc_id", "n_chars", F.coalesce("next_id", "after").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare them.

    The edit replaces the last third of a text by as much of the start of the next
    document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Rows without a doc_id have
    no place in the order and are left out; a null text counts as empty.
    """
    links = following(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    starts = join_by_size(docs.select(F.col("doc_id").alias("next_id"), text.alias("text")), links,
                          "next_id", "inner", 24)
    third = F.floor(F.col("n_chars") / 3).cast("int")
    starts = (with_fingerprint(starts, F.col("text"), "next_print")
              .select("doc_id", "n_chars", F.substring(F.col("text"), F.lit(1), third).alias("start"),
                      hashes("next_print").alias("next_hashes")))
    both = docs.select("doc_id", text.alias("text")).join(starts, "doc_id")
    kept = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - third).cast("int"))
    both = both.withColumn("edited", F.concat(kept, F.col("start"))).drop("start")
    both = with_fingerprint(both, F.col("text"), "own").drop("text")
    both = both.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    both = with_fingerprint(both, F.col("edited"), "changed").drop("edited")
    both = both.withColumns({"own_hashes": hashes("own"), "changed_hashes": hashes("changed")})
    return both.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                       as_text("changed").alias("edited_fingerprint"),
                       likeness("own_hashes", "changed_hashes").alias("near_edited"),
                       likeness("own_hashes", "next_hashes").alias("near_next"))
