"""Text quality by pairwise ranking.

A Bradley-Terry model gives each text a strength, a weighted sum of features of
its characters, words and lines. The weights are learned from pairs of a good
and a bad text: the chance that the good one wins is the logistic function of
the difference of the strengths. The cut between kept and rejected texts is the
quantile of the strengths that the share of bad texts names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm import sampling
from warestar.llm.storage import stored
from warestar.llm.texts import LOWER_VALUES, Piece, SpanHashes, pieces, spans_where, totals, words
from warestar.operators.sequence import RANK_COL, ordered_prefix

#: Pairs that the model is at least fitted on, where so many can be formed.
PAIRS = 60_000
#: Bins in which strengths are counted at once.
BINS = 4096
#: A text is kept from this score on.
KEEP_SCORE = 0.3
HELD_OUT = (5, 0)

#: Classes of bytes whose share of a text is a feature; all other bytes are in none.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!", "?",
           "#", "$", "%", "&", "*", "|", "<>", "{}[]()", "=+~^", "@_/\\", ":;", "-", "'\"`"]
OTHER_CHARACTERS = len(CLASSES) + 1
#: Two for each class of bytes, and eleven of words and lines.
FEATURES = 2 * (OTHER_CHARACTERS + 1) + 11
CLASS_OF = np.array([OTHER_CHARACTERS if b >= 128 else next((k + 1 for k, c in enumerate(CLASSES) if chr(b) in c), 0)
                     for b in range(256)], np.uint8)


def _repeated(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's items that an earlier item of the same text equals."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    first = np.unique((hashes >> np.uint64(24)) | (owner << np.uint64(40))) >> np.uint64(40)
    return 1 - np.bincount(first.astype(np.int64), minlength=len(counts)) / np.maximum(counts, 1) * (counts > 0) - (counts == 0)


def features(piece: Piece) -> np.ndarray:
    """A row of features for each text; all zero, but for the lengths, for an empty one."""
    n = np.maximum(piece.lengths, 1)
    owner = np.repeat(np.arange(len(piece), dtype=np.int32) * 32, piece.lengths)
    shares = np.bincount(owner + CLASS_OF[piece.data], minlength=32 * len(piece)).reshape(-1, 32)[:, :OTHER_CHARACTERS + 1] / n[:, None]
    hashes = SpanHashes(piece.data, LOWER_VALUES)
    found = words(piece, hashes)
    count = np.diff(found.bounds)
    same = np.zeros(len(found.hashes), bool)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    starts, ends = spans_where(piece.data != 10, piece.bounds)
    lines = np.searchsorted(starts, piece.bounds)
    length = np.log1p(count)
    repeats = np.stack([_repeated(found.hashes, found.bounds), totals(same, found.bounds) / np.maximum(count, 1),
                        _repeated(hashes.of(starts, ends), lines)], 1)
    letters = totals(found.ends - found.starts, found.bounds) / np.maximum(count, 1)
    return np.concatenate([shares, np.sqrt(shares), repeats, repeats ** 2, repeats[:, :1] * length[:, None],
                           np.stack([length, length ** 2 / 10, letters / 10, np.log1p(np.diff(lines))], 1)], 1)


@dataclass
class Ranking:
    """Weights of the standardised features, and the strength at which texts are cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    @classmethod
    def undecided(cls) -> Ranking:
        """Without texts of both classes there are no pairs to learn from: then every text scores 0.5, and none is rejected."""
        return cls(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(KEEP_SCORE / (1 - KEEP_SCORE))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; KEEP_SCORE lies at the cut."""
        odds = np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(((rows - self.mean) / self.scale) @ self.weights - self.cut + odds, -500, 500)))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every text that is not null."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(features(piece).astype(np.float32).ravel()), FEATURES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), rows], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("text is not null").select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features array<float>")


def summed(rows: DataFrame, summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a summary of fixed size over all batches of the column `features`; each task sends one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + summary(batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return np.sum([np.frombuffer(r.total) for r in rows.select("features").mapInArrow(add, "total binary").toLocalIterator()], axis=0)


def pairs_of(known: DataFrame, good: int, bad: int) -> DataFrame:
    """Differences of the features of a good and a bad text. Every text is in a pair, and in several if there are few."""
    fewer, more = min(good, bad), max(good, bad)
    each = min(fewer, max(1, -(-PAIRS // more)))
    ranked = ordered_prefix(known, [F.col("quality"), F.xxhash64("doc_id"), F.col("doc_id")])
    place = (F.col(RANK_COL) - F.when(F.col("quality") == 1, bad).otherwise(0)) % fewer
    shifts = F.explode(F.sequence(F.lit(0), F.lit(each - 1)))
    rarer = int(good <= bad)
    one = ranked.where(F.col("quality") == rarer).select(place.alias("place"), F.col("features").alias("one"))
    two = ranked.where(F.col("quality") != rarer).select(place.alias("at"), F.col("features").alias("two"), shifts.alias("shift")).select(
        ((F.col("at") + F.col("shift")) % fewer).alias("place"), "two")
    better, worse = ("one", "two") if rarer else ("two", "one")
    return one.join(two, "place").select(F.zip_with(better, worse, lambda x, y: x - y).alias("features"))


def cut_between(known: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, below: int) -> float:
    """A strength that so many texts do not exceed: the middle of the gap above them, found by counting ever finer bins."""
    edges = np.tan(np.linspace(-np.pi / 2, np.pi / 2, BINS + 1))
    for _ in range(4):
        counted = summed(known, lambda x, e=edges: np.searchsorted(np.sort(((x - mean) / scale) @ weights), e, "right").astype(np.float64))
        fitting = edges[counted == below]
        if len(fitting) > 2:
            break
        at = int(np.searchsorted(counted, below))
        low, high = max(at - 1, 0), min(at + max(1, len(fitting)), BINS)
        edges = np.linspace(edges[low], edges[high], BINS + 1)
    return float((fitting[0] + fitting[-1]) / 2 if len(fitting) else edges[BINS // 2])


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 1.0) -> Ranking:
    """Fit on all labelled texts, whole; rows without a text or a label are left out.

    Only sums over all texts or pairs reach the driver: their size depends on the number of features alone.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    known = stored(measured(docs).join(known, "doc_id"), "labelled")
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return Ranking.undecided()
    n = sum(counts.values())
    mean = summed(known, lambda x: x.sum(0)) / n
    scale = np.sqrt(summed(known, lambda x: ((x - mean) ** 2).sum(0)) / n) + 1e-6
    pairs = stored(pairs_of(known, counts[1], counts[0]), "pairs")
    weights = np.zeros(FEATURES)

    def slopes(differences: np.ndarray) -> np.ndarray:
        x = differences / scale
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        return np.concatenate([(x.T @ (1 - p))[None], (x * (p * (1 - p))[:, None]).T @ x]).ravel()

    for _ in range(12):  # Newton steps on the logistic loss of the differences
        slope, *curve = summed(pairs, slopes).reshape(-1, FEATURES)
        weights = weights + np.linalg.solve(np.array(curve) + penalty * np.eye(FEATURES), slope - penalty * weights)
    return Ranking(mean, scale, weights, cut_between(known, mean, scale, weights, counts[0]))


def rank(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """(doc_id, score, predicted) for every text; a null text counts as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = ranking.score(features(piece))
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def learned_ranking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Ranking:
    folds, held_out = HELD_OUT
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(sampling.fold(F.col("doc_id"), folds) != held_out)
    return fit(docs, labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and class of every document, learned from four of five folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folds, held_out = HELD_OUT
    return rank(docs, learned_ranking(spark, docs, sf_dir)).select(
        "doc_id", (sampling.fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", "predicted")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier does not reject, unchanged."""
    shared = spark.sparkContext.broadcast(learned_ranking(spark, docs, sf_dir))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series(np.concatenate([shared.value.score(features(p)) for p in pieces(iter([batch]))]) >= KEEP_SCORE)

    return docs.where(good(F.coalesce("text", F.lit(""))))
