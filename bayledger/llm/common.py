"""Word hashing, packed hash exchange and checkpoints shared by the operators.

Words are runs of characters other than space and the control characters
0x09 to 0x0D, which is how `bytes.split()` cuts UTF-8 text.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.session import checkpoint_dir

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bits of a filter: 4 MB, whatever number of values set them.
FILTER_BITS = 1 << 25
PACKED = "bucket int, decided boolean, ids binary, counts binary, hashes binary"


def saved(df: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def unsized(df: DataFrame) -> DataFrame:
    """The same rows without what Spark estimates of their size.

    Spark multiplies the estimates of both sides of a join, and a checkpoint
    keeps the product. In a loop that joins a table with what was made from it,
    the number's length so doubles or trebles each time, until the driver has no
    memory for it. Rows are converted on each read: for narrow tables.
    """
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and saved tables that nothing refers to any more.

    Spark does so only when the driver's memory is cleaned, which may otherwise
    not happen during a loop that leaves many small files.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class WordHashes(dict):
    """64-bit hash of each word, remembered while the vocabulary is small enough."""

    def __init__(self, normalise: Callable[[bytes], bytes] | None = None, remember: int = 100_000):
        super().__init__()
        self.normalise, self.remember = normalise, remember

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remember:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(self.normalise(word) if self.normalise else word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of every window of a fixed number of words."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def windows(self, words: np.ndarray, width: int) -> np.ndarray:
        n = len(words) - width + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        if len(self.powers) < len(words):
            size = 1 << len(words).bit_length()
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)], dtype=np.uint64)
                for x in (BASE, INVERSE))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:len(words)], out=sums[1:])
        found = (sums[width:] - sums[:-width]) * self.inverses[:n]
        return mixed(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def bucket_count(docs: DataFrame, text: str = "text", bytes_each: int = 16 << 20, least: int = 64) -> int:
    """Buckets for an exchange of word windows: one for each 16 MB of text, 64 at least."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(least, -(-total // bytes_each))


def packed(ids: np.ndarray, hashes: np.ndarray, decided: bool, buckets: int, dtype: str, keys: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows of PACKED for hashes whose `ids` ascend: one for each bucket, ids run-length coded.

    Buckets go by hash, or by `keys` for whole ("<u8") hashes.
    """
    if not len(ids):
        return
    bucket = ((hashes if keys is None else keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ids, hashes, bucket = ids[order], (hashes // np.uint64(buckets) if dtype == "<u4" else hashes)[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
        runs = np.flatnonzero(np.r_[True, np.diff(ids[a:b]) != 0])
        yield (int(bucket[a]), decided, ids[a:b][runs].tobytes(), np.diff(np.r_[runs, b - a]).astype("<i4").tobytes(),
               hashes[a:b].astype(dtype).tobytes())


def unpacked(rows: pa.Table, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, hashes) of packed rows."""
    ids, counts, hashes = (np.frombuffer(b"".join(x.as_buffer() for x in rows[name]), kind)
                           for name, kind in (("ids", "<i8"), ("counts", "<i4"), ("hashes", dtype)))
    return np.repeat(ids, counts), hashes


def by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct ids and the values of each."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    starts = np.flatnonzero(np.r_[True, np.diff(ids) != 0]) if len(ids) else np.empty(0, np.int64)
    return ids[starts], np.split(values, starts[1:]) if len(ids) else []


def blocks(batches: Iterable[pa.RecordBatch], features: Callable[[bytes], np.ndarray],
           size: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, hashes) of whole documents in blocks of about `size` hashes, ids ascending."""
    held: list[tuple[int, np.ndarray]] = []
    total = 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        held.sort(key=lambda x: x[0])
        return (np.repeat(np.array([i for i, _ in held], np.int64), [len(x) for _, x in held]),
                np.concatenate([x for _, x in held]))

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = features(text.as_buffer().to_pybytes() if text.is_valid else b"")
            if len(found):
                held.append((doc_id, found))
                total += len(found)
            if total >= size:
                yield block()
                held, total = [], 0
    if held:
        yield block()


def row_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def bit_filter(values: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, those of the 64-bit numbers in column `value` set, combined by Spark in pieces of 4 KB."""
    pieces = (values.select(F.pmod("value", F.lit(FILTER_BITS)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    filled = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for piece, bits in pieces:
        # Piece n holds the bits from 32768 * (n - 1) + 1 on; number 0 is the bit 0 alone.
        at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        places = (piece - 1) * 32768 + at + 1 if piece else at
        np.bitwise_or.at(filled, places >> 3, (1 << (places & 7)).astype(np.uint8))
    return filled


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each number may be among those that made the filter; never false for one that was."""
    low = values & (FILTER_BITS - 1)
    return (bits[low >> 3] >> (low & 7) & 1).astype(bool)
