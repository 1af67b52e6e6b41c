"""Hard negatives: for each anchor and positive, the best-scoring vectors of another label within a band of scores.

Scores are inner products. Vectors are dealt into shards and anchors into blocks,
and each pair of them is searched on its own. Each vector is cut into segments, of
which only the mean and the deviation are looked at first: the inner product of
two segments lies within the product of their deviations around that of their
means. Bounds from few long segments drop most vectors; the others get bounds from
more and shorter segments, and only what is still open is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from warestar.llm.storage import stored

SHARD_VECTORS = 8192
BLOCK_ANCHORS = 1024
#: Segments that a vector is cut into, level by level.
SEGMENTS = (2, 8)
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these shares of the positive, in percent.
LEAST_PERCENT, MOST_PERCENT = 30, 90
EXACT = 2 ** 53


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows; components that shorter ones lack are 0."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both scaled so that their products add up to bounds of the inner product."""
    width = -(-vectors.shape[1] // segments)
    cut = np.zeros((len(vectors), segments * width))
    cut[:, :vectors.shape[1]] = vectors
    cut = cut.reshape(len(vectors), segments, width)
    means = cut.mean(2)
    return means * np.sqrt(width), np.sqrt(((cut - means[:, :, None]) ** 2).sum(2))


class Shard:
    """Vectors in the order of their ids with the summaries of each level."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by([("vec_id", "ascending"), ("key", "ascending")])
        self.keys, self.ids, self.labels = (rows[c].to_numpy() for c in ("key", "vec_id", "label"))
        self.vectors = matrix(rows["vector"], width)
        self.exact = self.vectors.astype(np.float64)
        self.norms = np.sqrt((self.exact ** 2).sum(1))
        self.levels = [summaries(self.vectors, s) for s in SEGMENTS]

    def best(self, own: np.ndarray, anchor: np.ndarray, summary: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, most: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each band of scores, the places and scores of its k best among the vectors at the places `own`."""
        norm = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        for (means, deviations), (mean, deviation) in zip(self.levels, summary, strict=True):
            middle = means[own] @ mean
            reach = deviations[own] @ deviation + 1e-12 * norm * self.norms[own] + 1e-6  # and what rounding may take
            low, high = middle - reach, middle + reach
            is_open = np.zeros(len(own), bool)
            for a, b in zip(least, most, strict=True):
                sure = low[(low >= a) & (high <= b)]
                if len(sure) >= k:  # so many vectors of the band score this much or more
                    a = max(a, np.partition(sure, len(sure) - k)[len(sure) - k])
                is_open |= (high >= a) & (low <= b)
            own = own[is_open]
        if norm * self.norms[own].max(initial=0) < EXACT:
            scores = (self.exact[own] @ anchor.astype(np.float64)).astype(np.int64)
        else:
            scores = self.vectors[own] @ anchor
        for a, b in zip(least, most, strict=True):
            inside = np.flatnonzero((scores >= a) & (scores <= b))
            inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            yield own[inside], scores[inside]


def best_in_bands(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_key, anchor_id, band, rank, key, vec_id, score): the k best vectors of each band of scores of each anchor.

    anchors (key, vec_id, label, vector, bands); only vectors with the anchor's label count, or only those of others.
    """
    shards, blocks = max(1, -(-vectors.count() // SHARD_VECTORS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def one_of(parts: int) -> Column:
        return F.pmod("key", F.lit(parts)).cast("int")

    def each_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            queries = matrix(asked["vector"])
            shard = Shard(rows, queries.shape[1])
            queries = np.pad(queries, ((0, 0), (0, shard.vectors.shape[1] - queries.shape[1])))
            levels = [summaries(queries, s) for s in SEGMENTS]
            for i, (key, anchor_id, label, bands) in enumerate(zip(*(asked[c].to_pylist() for c in ("key", "vec_id", "label", "bands")), strict=True)):
                own = np.flatnonzero(((shard.labels == label) == same_label) & (shard.keys != key))
                least, most = (np.array([b[side] for b in bands]) for side in ("least", "most"))
                best = shard.best(own, queries[i], [(m[i], d[i]) for m, d in levels], least, most, k)
                found += [(np.full(len(at), key), np.full(len(at), anchor_id), np.full(len(at), band), shard.keys[at], shard.ids[at], scores)
                          for band, (at, scores) in enumerate(best)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 6
        return pa.table(columns, ["anchor_key", "anchor_id", "band", "key", "vec_id", "score"])

    here = vectors.select(one_of(shards).alias("shard"), each_of(blocks).alias("block"), "key", "vec_id", "label", "vector")
    asked = anchors.select(each_of(shards).alias("shard"), one_of(blocks).alias("block"),
                           *[F.col(c).alias(c) for c in ("key", "vec_id", "label", "vector", "bands")])  # columns of its own, apart from those of `here`
    found = here.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        compare, "anchor_key long, anchor_id long, band long, key long, vec_id long, score long")
    best = Window.partitionBy("anchor_key", "band").orderBy(F.desc("score"), "vec_id", "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    vectors (vec_id, label, vector) hold whole numbers. The positives are the anchor's best vectors of its own label. Rows
    that are equal in all three columns count once; others that share an id are rows of their own. Scores are exact below
    2^63; components that the shorter of two vectors lacks count as 0.
    """
    vectors = stored(vectors.withColumn("key", F.xxhash64("vec_id", "label", "vector")).dropDuplicates(["key"]), "vectors")
    anchors = vectors.where(is_anchor)
    every_score = F.expr(f"array(named_struct('least', {-2 ** 63 + 1}, 'most', {2 ** 63 - 1}))")
    best = stored(best_in_bands(vectors, anchors.withColumn("bands", every_score), True, positives), "positives")
    score = F.col("score")
    percent = score.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    band = F.struct(F.ceil(percent * least_percent).cast("long").alias("least"), F.floor(percent * most_percent).cast("long").alias("most"))
    bands = best.groupBy("anchor_key").agg(F.sort_array(F.collect_list(F.struct("rank", band.alias("band")))).alias("ranked")).select(
        F.col("anchor_key").alias("key"), F.col("ranked.band").alias("bands"))
    found = best_in_bands(vectors, anchors.join(bands, "key"), False, negatives)
    positive = best.select("anchor_key", (F.col("rank") - 1).cast("long").alias("band"), F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return found.join(positive, ["anchor_key", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", score.alias("negative_score"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(256 * x); rows without an id, a label or a finite vector are left out."""
    usable = ("vec_id is not null and label is not null and embedding is not null "
              "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                           F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every 100th embedding, where every seventh one counts as wrongly labelled: it bears the next label."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    noisy = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(noisy, F.col("vec_id") % 100 == 0)
