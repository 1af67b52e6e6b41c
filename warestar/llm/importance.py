"""Documents drawn by how much they look like a target text collection.

A text's features are runs of words, hashed into buckets. Each bucket's gain is
the log ratio of its share among the target's features to its share among the
corpus's; a document weighs the sum over its features. Adding Gumbel noise to the
weights and taking the highest draws documents without replacement, each with a
probability that grows with its weight.

The distinct words of some texts make up an Aho-Corasick dictionary. A word is
filed between delimiters, so that it is met only as a whole word, and carries its
CRC-32 and length. One scan of the texts then emits these payloads in order, and
those of adjacent words are composed into the CRC of a run: no run is ever spelled
out or hashed.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import stored
from warestar.llm.texts import WORD_BYTES, Piece, pieces, totals
from warestar.operators.sequence import RANK_COL, ordered_prefix

BUCKETS = 10_000
LONGEST_RUN = 1
FEWEST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
DELIMITER = " "
#: Every byte that belongs to no word is a delimiter; upper-case ASCII letters count as lower-case ones.
PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if WORD_BYTES[b] else 32 for b in range(256))
CRC_POLYNOMIAL = 0xEDB88320


@functools.lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """[power, byte, value]: a CRC's part from one of its bytes, after 2^power zero bytes have followed."""
    one = np.zeros((4, 256), np.uint32)
    for value in range(256):
        crc = value
        for _ in range(8):
            crc = crc >> 1 ^ (CRC_POLYNOMIAL if crc & 1 else 0)
        one[0, value] = crc
    for byte in range(1, 4):
        one[byte] = np.arange(256, dtype=np.uint32) << np.uint32(8 * (byte - 1))
    out = [one]
    for _ in range(31):
        out.append(_followed(out[-1], out[-1]))
    return np.stack(out)


def _followed(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (shift[0][crc & 255] ^ shift[1][crc >> np.uint32(8) & 255]
            ^ shift[2][crc >> np.uint32(16) & 255] ^ shift[3][crc >> np.uint32(24)])


def composed(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from the CRC of each and the length of the second in bytes."""
    out = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> power & 1)
        out[some] = _followed(_shifts()[power], out[some])
    return out ^ second


def payloads(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the piece in order, and the bounds per text."""
    starts = piece.bounds + np.arange(len(piece) + 1)  # a delimiter before each text and after the last
    plain = np.full(len(piece.data) + len(piece) + 1, 32, np.uint8)
    plain[np.arange(len(piece.data)) + np.repeat(np.arange(1, len(piece) + 1), piece.lengths)] = piece.data
    text = plain.tobytes().translate(PLAIN)
    dictionary = ahocorasick.Automaton()
    for word in set(text.split()):
        dictionary.add_word(f"{DELIMITER}{word.decode('latin-1')}{DELIMITER}", zlib.crc32(word) << 32 | len(word))
    if not len(dictionary):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(piece) + 1, np.int64)
    dictionary.make_automaton()
    # One character for each byte, so that places in the text are places among the bytes.
    met = np.fromiter(itertools.chain.from_iterable(dictionary.iter(text.decode("latin-1"))), np.uint64)
    ends, found = met[::2].astype(np.int64), met[1::2]
    return (found >> np.uint64(32)).astype(np.uint32), (found & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(ends, starts, "right")


def features(piece: Piece, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to `longest` words, the bounds per text, and the words of each text."""
    crcs, lengths, bounds = payloads(piece)
    text = np.repeat(np.arange(len(piece)), np.diff(bounds))
    space = np.full(len(crcs), zlib.crc32(DELIMITER.encode()), np.uint32)
    after_space = composed(space, crcs, lengths) if longest > 1 else crcs
    owners, values, run = [text], [crcs], crcs
    for extra in range(1, longest):
        run = composed(run[:-1], after_space[extra:], lengths[extra:] + 1)
        whole = np.flatnonzero(text[:len(run)] == text[extra:])
        owners.append(text[whole])
        values.append(run[whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return (np.concatenate(values)[order] % np.uint32(buckets)).astype(np.int32), np.searchsorted(owner[order], np.arange(len(piece) + 1)), np.diff(bounds)


def featured(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, words, features): the number of words and the bucket of each feature, per text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, bounds, words = features(piece, longest, buckets)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(words), lists], ["doc_id", "words", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, words long, features array<int>")


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("features")
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; tasks add up their own rows first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            held += np.bincount(_lists(batch)[0], minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    summed = rows.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to every count."""
    s, t, buckets = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for an id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
              fewest_words: int = FEWEST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document; `rank` is null for those that are not drawn.

    Of the documents with enough words, `percent` % are drawn. Null and wordless texts have no features and weigh 0.
    Repeated rows are documents of their own; a missing id counts as an empty one, and ties go to smaller ids.
    """
    rows = stored(featured(docs, longest, buckets), "features")
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(rows, buckets), bucket_counts(featured(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets), buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = _lists(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("words"), pa.array(np.diff(bounds).astype(np.int64)),
                                              pa.array(totals(gain.value[values], bounds))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed))
    enough = F.col("n_words") >= fewest_words
    drawn = rows.where(F.col("words") >= fewest_words).count() * percent // 100
    ranked = ordered_prefix(weighed, [F.when(enough, 0).otherwise(1).asc(), F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(enough & (F.col(RANK_COL) <= drawn), F.col(RANK_COL)).alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document weighed by its likeness to the benchmark texts; a tenth of the longer ones drawn."""
    return resampled(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("n_words")
