"""Near-duplicate documents by weighted minwise hashing.

A text is a bag of runs of five words, each weighted by how often the text has
it and by how rare its words are in the corpus (TF-IDF). Improved consistent
weighted sampling draws from each bag so that two texts draw the same with a
probability equal to their weighted Jaccard similarity. Texts that agree in all
draws of a band are candidates; their similarity is then computed exactly.

A band's bucket may hold very many texts. Each is first compared with one text
of the bucket, and those that differ from it go on, by bucket and the next band
together. This joins large groups of copies at the cost of one comparison a
text. In buckets that still hold several classes, every text is then compared
with all texts of other classes. A bucket of very many texts is cut into blocks,
and each two blocks meet in a task of their own, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.components import connected_components
from warestar.llm.storage import row_key, stored, whole_rows
from warestar.llm.texts import Piece, mix, pieces, shingles, words

SIMILARITY = 0.8
WORDS = 5
BANDS, ROWS = 12, 4
#: Times that the texts of a bucket are compared with one of them, before those still apart are compared with all others.
ROUNDS = 3
#: Texts of a bucket, and bytes of text, that are compared with each other at once. A larger bucket is cut into such blocks.
BLOCK, BLOCK_BYTES = 2048, 1 << 24
#: Words share this many counters for their document frequency.
COUNTERS = 1 << 16


def _drawn(draws_made: int = BANDS * ROWS, seed: int = 11, rows: int = 1 << 13) -> tuple[np.ndarray, ...]:
    """Random numbers for each draw: two of the gamma distribution (2, 1) and one uniform."""
    draw = np.random.default_rng(seed)
    size = (draws_made, rows)
    return tuple(x.astype(np.float32) for x in (draw.gamma(2, size=size), np.log(draw.gamma(2, size=size)), draw.random(size)))


def word_counters(piece: Piece) -> np.ndarray:
    """Texts of the piece that hold a word of each counter."""
    found = words(piece)
    owner = np.repeat(np.arange(len(piece)), np.diff(found.bounds))
    pairs = np.unique(owner * COUNTERS + (found.hashes % np.uint64(COUNTERS)).astype(np.int64))
    return np.bincount(pairs % COUNTERS, minlength=COUNTERS)


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word counter over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held = 0, np.zeros(COUNTERS, np.int64)
        for piece in pieces(batches):
            held += word_counters(piece)
            n += len(piece)
        some = np.append(np.flatnonzero(held), COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(np.append(held, n)[some])], ["counter", "texts"])

    rows = docs.select("text").mapInArrow(count, "counter long, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    held = np.zeros(COUNTERS + 1)
    held[rows["counter"].to_numpy()] = rows["texts"].to_numpy()
    return np.log((held[-1] + 1) / (held[:-1] + 0.5)).clip(0.1).astype(np.float32)


def weighted_shingles(piece: Piece, rarities: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights, and the bounds per text; sorted by shingle within a text."""
    found = words(piece)
    hashes, first, bounds = shingles(found, WORDS)
    rare = np.concatenate([[0], np.cumsum(rarities[(found.hashes % np.uint64(COUNTERS)).astype(np.int64)], dtype=np.float64)])
    last = np.minimum(first + WORDS, np.repeat(found.bounds[1:], np.diff(bounds)))
    weight = (rare[last] - rare[first]) / np.maximum(last - first, 1)
    owner = np.repeat(np.arange(len(piece), dtype=np.uint64), np.diff(bounds))
    keys, at, times = np.unique((owner << np.uint64(44)) | (hashes >> np.uint64(20)), return_index=True, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(piece) + 1, dtype=np.uint64) << np.uint64(44))
    return hashes[at], (weight[at] * times).astype(np.float32), bounds


def draws(hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, random: tuple[np.ndarray, ...]) -> np.ndarray:
    """[draw, text]: the smallest sampling value of each text, which names the shingle and the weight step it fell on."""
    scale, level, shift = random
    one = (hashes & np.uint64(scale.shape[1] - 1)).astype(np.int64)
    two = ((hashes >> np.uint64(30)) & np.uint64(scale.shape[1] - 1)).astype(np.int64)
    log = np.log(weights)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(scale), len(bounds) - 1), np.inf, np.float32)
    for k in range(len(scale) if len(full) else 0):
        r, b = scale[k][one], shift[k][two]
        values = np.floor(log / r + b)
        values -= b
        values += 1
        values *= r
        out[k, full] = np.minimum.reduceat(level[k][two] - values, bounds[:-1][full])
    return out


def signatures(docs: DataFrame, rarities: np.ndarray) -> DataFrame:
    """(text_key, buckets, size) of every distinct text that has a word: a bucket per band, and the bytes of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(rarities)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = _drawn()
        for piece in pieces(batches):
            hashes, weights, bounds = weighted_shingles(piece, shared.value)
            drawn = draws(hashes, weights, bounds, random).view(np.uint32).astype(np.uint64)
            buckets = np.zeros((len(piece), BANDS), np.uint64)
            for band in range(BANDS):
                for row in range(ROWS):
                    buckets[:, band] = mix(buckets[:, band] + drawn[band * ROWS + row] + np.uint64(band + 1))
            some = np.flatnonzero(np.diff(bounds))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(buckets[some].view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece.rows.column("text_key").take(pa.array(some)), lists, pa.array(piece.lengths[some])],
                                             ["text_key", "buckets", "size"])

    return docs.select("text_key", "text").mapInArrow(sign, "text_key long, buckets array<long>, size long").groupBy("text_key").agg(
        F.first("buckets").alias("buckets"), F.first("size").alias("size"))


def similarities(rows: pa.RecordBatch, rarities: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts `one` and `two` of each row."""
    sides = []
    for column in ("one", "two"):
        keys, weights, at = [], [], 0
        for piece in pieces([rows], column):
            hashes, w, bounds = weighted_shingles(piece, rarities)
            owner = np.repeat(np.arange(at, at + len(piece), dtype=np.uint64), np.diff(bounds))
            keys.append((owner << np.uint64(44)) | (hashes >> np.uint64(20)))
            weights.append(w)
            at += len(piece)
        sides.append((np.concatenate(keys), np.concatenate(weights).astype(np.float64)))
    (a, wa), (b, wb) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    def owner(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(44)).astype(np.int64)

    both = np.bincount(owner(a[i]), np.minimum(wa[i], wb[j]), rows.num_rows)
    return both / np.maximum(np.bincount(owner(a), wa, rows.num_rows) + np.bincount(owner(b), wb, rows.num_rows) - both, 1e-9)


def similar(pairs: DataFrame, texts: DataFrame, rarities: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are at least so similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(rarities)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "one"):
            keep = np.flatnonzero(similarities(piece.rows, shared.value) >= least)
            yield piece.rows.select(["a", "b"]).take(pa.array(keep))

    one = texts.select(F.col("text_key").alias("a"), F.col("text").alias("one"))
    two = texts.select(F.col("text_key").alias("b"), F.col("text").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(verify, "a long, b long")


def joining_pairs(cell: pa.Table, rarities: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar texts that join all classes of the cell which have such texts.

    Every two texts of different classes are compared, but for those whose classes an earlier pair has joined. Where the
    cell holds two blocks, these are compared with each other only.
    """
    found, at = [], 0
    for batch in cell.combine_chunks().to_batches():
        for piece in pieces([batch]):
            hashes, weights, bounds = weighted_shingles(piece, rarities)
            found.append((hashes, weights.astype(np.float64), np.repeat(np.arange(at, at + len(piece)), np.diff(bounds))))
            at += len(piece)
    hashes, weights, owner = (np.concatenate(x) for x in zip(*found, strict=True))
    total = np.bincount(owner, weights, at)
    _, shingle, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    shingle, weights, owner = shingle[shared], weights[shared], owner[shared]
    bounds = np.searchsorted(owner, np.arange(at + 1))
    classes = np.unique(cell["component"].to_numpy(), return_inverse=True)[1]
    second = int(np.searchsorted(cell["block"].to_numpy(), cell["block"][-1].as_py()))  # 0 where there is one block
    here, one, two = np.zeros(len(times)), [], []
    for i in np.flatnonzero(classes != np.bincount(classes).argmax()):  # of two classes, one is not the largest
        low, high = (0, at) if not second else (second, at) if i < second else (0, second)
        own, others = slice(bounds[i], bounds[i + 1]), slice(bounds[low], bounds[high])
        if own.start == own.stop or (classes[low:high] == classes[i]).all():
            continue
        here[shingle[own]] = weights[own]
        both = np.bincount(owner[others] - low, np.minimum(here[shingle[others]], weights[others]), high - low)
        here[shingle[own]] = 0
        for j in np.flatnonzero(both >= least * np.maximum(total[i] + total[low:high] - both, 1e-9)) + low:
            if classes[j] != classes[i]:
                one.append(i)
                two.append(j)
                classes[classes == classes[j]] = classes[i]
    return np.array(one, np.int64), np.array(two, np.int64)


def unjoined_pairs(signed: DataFrame, links: DataFrame, texts: DataFrame, rarities: np.ndarray, least: float) -> DataFrame:
    """(a, b): similar texts that share a bucket, but that no chain of links joins; enough of them to join their classes."""
    shared = signed.sparkSession.sparkContext.broadcast(rarities)
    classes = connected_components(links).withColumnRenamed("node", "text_key")
    members = signed.join(classes, "text_key", "left").select(
        "text_key", "size", F.coalesce("component", "text_key").alias("component"), F.explode("buckets").alias("bucket"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks")).where("low < high")
    dealt = members.join(mixed.select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    # Each block meets every other one; a lone block meets itself. Two blocks compare the texts within them in a cell of their own.
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "block", "text_key", "component")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(cell: pa.Table) -> pa.RecordBatch:
            one, two = joining_pairs(cell, shared.value, least)
            keys = cell["text_key"].to_numpy()
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(keys[one], keys[two])), pa.array(np.minimum(keys[one], keys[two]))], ["a", "b"])

        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            cell = rows["cell"].to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1])
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield pairs(rows.slice(start, end - start))
            rest = rows.slice(bounds[-1])  # its cell may go on in the next batch
        if rest is not None:
            yield pairs(rest)

    cells = cells.join(texts.select("text_key", "text"), "text_key").repartition("cell").sortWithinPartitions("cell", "block")
    return cells.mapInArrow(compare, "a long, b long").distinct()


def similar_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(a, b): links between the keys of different texts in docs (text_key, text), enough to join each class."""
    rarities = rarity(docs)
    signed = stored(signatures(docs, rarities), "signatures")
    members = signed.select("text_key", F.posexplode("buckets").alias("band", "bucket"))
    texts, links = None, None
    for depth in range(1, ROUNDS + 1):
        heads = members.groupBy("bucket").agg(F.min("text_key").alias("head"), F.max("text_key").alias("last")).where("head < last")
        members = stored(members.join(heads.drop("last"), "bucket").where("text_key != head"), "members")
        if members.isEmpty():
            break
        pairs = members.select(F.col("text_key").alias("a"), F.col("head").alias("b")).distinct()
        if texts is None:  # all later candidates are among the first ones
            nodes = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct()
            texts = stored(docs.join(nodes, "text_key", "left_semi").dropDuplicates(["text_key"]), "candidates")
        found = stored(similar(pairs, texts, rarities, least), "links")
        links = found if links is None else links.unionByName(found)
        rest = members.join(found.select(F.col("a").alias("text_key"), F.col("b").alias("head")), ["text_key", "head"], "left_anti")
        following = F.element_at("buckets", ((F.col("band") + depth) % BANDS + 1).cast("int"))
        members = rest.join(signed, "text_key").select("text_key", "band", F.xxhash64("bucket", "head", following).alias("bucket"))
    if links is None:
        return docs.sparkSession.createDataFrame([], "a long, b long")
    return links.unionByName(stored(unjoined_pairs(signed, links, texts, rarities, least), "more-links"))


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, row_key, group_id, first) for every document; group_id is the smallest doc_id of its class.

    Equal texts are always one class, empty and null ones too; texts without a word are only alike if equal. Rows that
    are equal share a row_key. `first` marks one row_key of each class, also where ids are missing or repeated.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key().alias("row_key")).withColumn(
        "text_key", F.xxhash64("text"))
    classes = connected_components(similar_texts(keyed.select("text_key", "text"), least))
    place = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row_key")
    texts = keyed.groupBy("text_key").agg(F.min(place).alias("first")).join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    texts = stored(texts, "classes")
    groups = texts.groupBy("component").agg(F.min("first").alias("least"))
    return keyed.select("doc_id", "row_key", "text_key").join(texts.join(groups, "component").select("text_key", "least"), "text_key").select(
        "doc_id", "row_key", F.col("least.doc_id").alias("group_id"), (F.col("row_key") == F.col("least.row_key")).alias("first"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "group_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class, unchanged: the one with the smallest id."""
    first = near_duplicates(docs).where("first").select("row_key").distinct()
    return whole_rows(docs).join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")
