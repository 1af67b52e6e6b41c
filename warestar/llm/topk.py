"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into shards and queries into blocks, and each pair of them is
searched on its own. A shard keeps one sorted list of its vectors per dimension.
A query reads all lists from their ends inwards, scoring every vector that it
meets. No vector beyond the depth read so far can score more than the sum of
what the lists hold there, each from the end that suits the query's sign; once
that is less than the k-th best score, the search is over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
FIRST_DEPTH = 8
QUERIES_AT_ONCE = 128
NONE = np.iinfo(np.int64).min


def different(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without their repetitions."""
    known, number = np.unique(ids, return_inverse=True)
    if len(known) == len(ids):
        return ids, vectors
    first = np.unique(np.column_stack([number, vectors]), axis=0, return_index=True)[1]
    return ids[first], vectors[first]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of the k best of a shard for each query, never the query itself; ties go to smaller ids.

    All queries read both ends of all lists in steps, so that each step scores its new vectors for all of them at once.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n = len(ids)
    lists = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, lists, 0)
    places = np.empty_like(lists)
    np.put_along_axis(places, lists, np.arange(n)[:, None], 0)
    depths = np.minimum(places, n - 1 - places).min(1)  # how far from its nearer end the vector is met first
    out = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        own, asked = query_ids[start:start + QUERIES_AT_ONCE], queries[start:start + QUERIES_AT_ONCE]
        # A score and a place among the ids in one number: the higher, the better.
        best = np.full((len(own), k), NONE)
        active, a, b = np.arange(len(own)), 0, FIRST_DEPTH
        while len(active) and a < n:
            new = np.flatnonzero((depths >= a) & (depths < b))
            ranked = (asked[active] @ vectors[new].T).astype(np.int64) * n + (n - 1 - new)
            ranked[own[active][:, None] == ids[new]] = NONE
            both = np.concatenate([best[active], ranked], 1)
            best[active] = np.partition(both, both.shape[1] - k, 1)[:, -k:]
            if b >= n:
                break
            most = np.maximum(asked[active], 0) @ values[n - 1 - b] + np.minimum(asked[active], 0) @ values[b]
            active = active[best[active].min(1) // n <= most]
            a, b = b, 2 * b
        query, place = np.nonzero(best != NONE)
        found = best[query, place]
        out.append((own[query], ids[n - 1 - found % n], found // n))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors (vec_id, vector) with the highest inner products for each query.

    Vectors hold whole numbers; scores are exact below 2^49. Only vectors of the query's length are compared with it. A
    query is never its own result, nor are other vectors under its id. Equal rows count once; an id with several vectors
    is one query with the best results of all of them, and as a result it is listed for each of them.
    """
    vectors, queries = vectors.where("size(vector) > 0"), queries.where("size(vector) > 0")
    n, q = vectors.count(), queries.count()
    shards, blocks = max(1, -(-n // SHARD_VECTORS)), max(1, -(-q // BLOCK_QUERIES))

    def one_of(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def each_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    here = vectors.select(one_of(shards).alias("shard"), each_of(blocks).alias("block"), F.size("vector").alias("length"), "vec_id", "vector")
    asked = queries.select(each_of(shards).alias("shard"), one_of(blocks).alias("block"), F.size("vector").alias("length"), "vec_id", "vector")

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            found = search(*different(left["vec_id"].to_numpy(), matrix(left)), *different(right["vec_id"].to_numpy(), matrix(right)), k)
        else:
            found = [np.zeros(0)] * 3
        return pa.table([pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])

    found = here.groupBy("shard", "block", "length").cogroup(asked.groupBy("shard", "block", "length")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """Vectors with each component x as floor(256 * x); those that are null or hold a null or non-finite one are left out."""
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return embeddings.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k embeddings with the highest inner products for every 50th one, exactly."""
    vectors = whole_numbers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
