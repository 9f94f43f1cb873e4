"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.session import storage_root, stored

# A word is a run of characters other than ASCII white space.  On UTF-8 bytes
# this is exactly what ``bytes.split()`` returns.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SALTS = 256                                        # tasks that share the rows of a frequent key


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(text) -> bytes:
    """UTF-8 bytes of a text; a null text counts as empty."""
    return text.encode("utf-8") if isinstance(text, str) else b""


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose hashed id falls into the held-out fold."""
    remainder = F.crc32(doc_id.cast("string")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def stored_by_key(df: DataFrame, key: str) -> DataFrame:
    """As :func:`stored`, in buckets by ``key``: joins on it don't shuffle these rows again."""
    spark = df.sparkSession
    name = f"intermediate_{uuid.uuid4().hex}"
    path = f"{storage_root(spark)}/intermediate/{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).option("compression", "zstd").option("path", path)
     .saveAsTable(name, format="parquet"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")                # only its name: the files lie outside the warehouse
    return table


def keep_counted(rows: DataFrame, counted: DataFrame, key: str, spread: str) -> DataFrame:
    """Rows whose ``key`` is in ``counted`` (``key`` and ``n``, how many rows have it).

    A key with over a thousandth of these rows is frequent; there are fewer than 1000
    such keys.  Their rows are dealt to ``SALTS`` tasks by a hash of ``spread``.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total / 1000
    salts = F.when(frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    hot = F.broadcast(counted.where(frequent).select(key, F.lit(True).alias("_hot")))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).otherwise(0)
    return (rows.join(hot, key, "left").withColumn("_salt", salt).drop("_hot")
            .join(counted.select(key, F.explode(salts).alias("_salt")), [key, "_salt"], "left_semi").drop("_salt"))


def join_by_size(large: DataFrame, small: DataFrame, on, how: str, row_bytes: int | Column,
                 max_bytes: int = 8 << 20) -> DataFrame:
    """Join that broadcasts ``small`` only if its measured size is within ``max_bytes``.

    ``row_bytes`` is an upper estimate of a row's size, or a column that gives
    it.  A larger table is joined by a shuffle; the result is the same.
    """
    each = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    size = small.agg(F.sum(each.cast("long"))).first()[0] or 0
    return large.join(F.broadcast(small) if size <= max_bytes else small, on, how)


def lean(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInPandas`` that ends by giving its freed memory back to the system.

    Spark reuses Python workers.  Without this, each keeps as much as its largest task took.
    """
    def task(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # of the GNU C library
        if trim:
            trim(0)

    return task


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijective finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all if there are fewer), chosen by a hash of ``key``."""
    share = min(1.0, rows / max(1, df.count()))
    # The whole hash is compared, so that the smallest share still finds rows.
    return df if share == 1 else df.where(F.xxhash64(F.col(key)) < int((2 * share - 1) * 2 ** 63))


class Tally:
    """Adds up counts of integer keys in NumPy, merging whenever they pile up."""

    def __init__(self, pending: int = 1 << 21):
        self.pending, self.size = pending, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > self.pending:
            merged = self.merged()
            self.parts, self.size = [merged], len(merged[0])
            self.pending = max(self.pending, 2 * self.size)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, places = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.concatenate([c for _, c in self.parts])
        return keys, np.bincount(places, weights=counts, minlength=len(keys)).astype(np.int64)
