"""Removal of long byte strings that occur more than once in a corpus.

Comparing all suffixes of a large corpus in one order would send every text
around many times over. Instead each window of the looked-for length is filed
under an anchor: the short string in it with the smallest hash. Equal windows
have equal anchors, so only texts around anchors that occur more than once are
compared. These are cut out once per distinct content, dealt into shards by
anchor, and each shard is ordered by a suffix array, in which equal windows are
neighbours. An anchor with very many distinct surroundings is dealt over several
shards. Each of these sorts the fingerprints of its windows, cuts the list at
fixed bounds by binary search, and lists for the same bounds are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import row_key, stored
from warestar.llm.suffixes import common_prefixes, suffix_array
from warestar.llm.texts import SpanHashes, mix, pieces

#: Bytes that a repeated string has at least.
LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 32
#: Bits for the position beside the part of an anchor's hash that is compared; a Spark string has under 2^31 bytes.
POSITION_BITS = np.uint64(31)
#: Distinct surroundings of one anchor that are compared in one shard.
SHARD_FRAGMENTS = 8000
#: Bytes from which a shard's fragments are ordered without waiting for more.
SHARD_BYTES = 1 << 20
MERGE_RANGES = 1024


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values in a row."""
    step, out = 1, values
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def fragments(length: int, anchor: int):
    """For mapInArrow: a row for each run of windows with one anchor, or (with no anchor) of known repeats in a text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, n = piece.data, len(piece.data) - length + 1
            if n < 1:
                continue
            hashes = SpanHashes(data)
            grams = hashes.every(anchor)
            positions = np.arange(len(grams), dtype=np.uint64)
            chosen = _smallest((grams >> POSITION_BITS << POSITION_BITS) | positions, length - anchor + 1)[:n]
            chosen = (chosen & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
            owner = np.repeat(np.arange(len(piece)), piece.lengths)
            fits = owner[:n] == owner[length - 1:]
            change = np.ones(n, bool)
            change[1:] = (chosen[1:] != chosen[:-1]) | ~fits[:-1]
            starts = np.flatnonzero(change & fits)
            if not len(starts):
                continue
            change = np.ones(n, bool)
            change[:-1] = (chosen[1:] != chosen[:-1]) | ~fits[1:]
            ends = np.flatnonzero(change & fits) + 1
            at, doc = chosen[starts], owner[starts]
            content = mix(hashes.of(starts, ends + length - 1) + (at - starts).astype(np.uint64))
            # The same content again in the same text: these are repeats already; one row stands for them all.
            same = mix(content + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, first, which, copies = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
            again = copies[which] > 1
            keys = piece.rows.column("row_key").to_numpy()
            offset = piece.bounds[:-1]
            yield pa.RecordBatch.from_pydict({
                "row_key": keys[doc[first]], "anchor": grams[at[first]].view(np.int64), "content": content[first].view(np.int64),
                "start": starts[first] - offset[doc[first]], "windows": (ends - starts)[first], "copies": np.minimum(copies, 2)})
            if again.any():
                a, b, d = starts[again], ends[again], doc[again]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] > b[:-1]) | (d[1:] != d[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(a)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[d[head]]), pa.nulls(len(head), pa.int64()), pa.nulls(len(head), pa.int64()),
                     pa.array(a[head] - offset[d[head]]), pa.array(b[tail] - a[head]), pa.array(np.full(len(head), 2))],
                    ["row_key", "anchor", "content", "start", "windows", "copies"])
    return cut


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the fragments listed for each text."""
    for piece in pieces(batches):
        texts = piece.data.tobytes()
        found = piece.rows.column("fragments")
        counts = np.diff(found.offsets.to_numpy())
        inner = found.flatten()
        begin = np.repeat(piece.bounds[:-1], counts) + inner.field("start").to_numpy()
        end = begin + inner.field("size").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [inner.field("anchor"), inner.field("content"), inner.field("copies"), inner.field("shard"), inner.field("windows"),
             pa.array([texts[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())],
            ["anchor", "content", "copies", "shard", "windows", "bytes"])


REPEATS = "anchor long, content long, start long, windows long, mark long, place int"


def _compare(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Order the fragments of whole shards by suffix; report runs of repeated windows, and all others of split anchors.

    A window that another shard may hold too comes with its fingerprint as `mark`; a repeated run has none.
    """
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    windows, copies = rows["windows"].to_numpy(), rows["copies"].to_numpy()
    begin = np.concatenate([[0], np.cumsum(windows + length - 1)])[:-1]
    row = np.repeat(np.arange(len(windows)), windows)
    first = np.cumsum(windows) - windows
    inner = np.arange(len(row)) - np.repeat(first, windows)
    position = begin[row] + inner
    order = suffix_array(data, length)
    kinds = np.empty(len(data), np.int64)
    kinds[order] = np.cumsum(common_prefixes(data, order) < length)
    kind = kinds[position]
    repeated = np.bincount(kind, copies[row])[kind] > 1
    anchors, contents = rows["anchor"].to_numpy(), rows["content"].to_numpy()
    new = repeated.copy()
    new[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
    stop = repeated.copy()
    stop[:-1] &= ~repeated[1:] | (row[1:] != row[:-1])
    a, b = np.flatnonzero(new), np.flatnonzero(stop)
    yield pa.RecordBatch.from_arrays(
        [pa.array(anchors[row[a]]), pa.array(contents[row[a]]), pa.array(inner[a]), pa.array(inner[b] - inner[a] + 1),
         pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int32())], ["anchor", "content", "start", "windows", "mark", "place"])
    split = (rows["shard"].to_numpy() >= 0)[row]
    if split.any():
        _, one = np.unique(kind, return_index=True)  # one window of each kind speaks for all in this shard
        one = one[split[one]]
        marks = SpanHashes(data).of(position[one], position[one] + length)
        by = np.argsort(marks)
        one, marks = one[by], marks[by]
        bounds = np.arange(1, MERGE_RANGES, dtype=np.uint64) * np.uint64((1 << 64) // MERGE_RANGES)
        places = np.repeat(np.arange(MERGE_RANGES), np.diff(np.concatenate([[0], np.searchsorted(marks, bounds), [len(marks)]])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[row[one]]), pa.array(contents[row[one]]), pa.array(inner[one]), pa.array(np.ones(len(one), np.int64)),
             pa.array(marks.view(np.int64)), pa.array(places.astype(np.int32))],
            ["anchor", "content", "start", "windows", "mark", "place"])


def shard_repeats(length: int):
    """For mapInArrow over rows sorted by anchor and shard: compare a few megabytes of whole shards at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < SHARD_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            key = rows["anchor"].to_numpy(), rows["shard"].to_numpy()
            change = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1]))
            if len(change):
                whole = int(change[-1]) + 1
                yield from _compare(rows.slice(0, whole), length)
                held = rows.slice(whole).combine_chunks().to_batches()
                size = sum(x.nbytes for x in held)
        if held:
            yield from _compare(pa.Table.from_batches(held), length)
    return compare


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                   shard_fragments: int = SHARD_FRAGMENTS) -> DataFrame:
    """(row_key, start, windows) of the windows in docs (row_key, text) that occur anywhere else too."""
    found = stored(docs.mapInArrow(fragments(length, anchor), "row_key long, anchor long, content long, start long, windows long, "
                                   "copies long"), "fragments")
    counts = found.where("anchor is not null").groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = found.join(counts.where("n > 1"), "anchor").withColumn("alike", F.expr("low = high")).drop("n", "low", "high")
    shared = stored(shared, "shared-fragments")
    whole = shared.where("alike").select("row_key", "start", "windows")

    # One text is cut out for each distinct content.
    mixed = shared.where("not alike")
    distinct = mixed.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("row_key", "start", "windows")).alias("at"))
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"))
    dealt = distinct.join(kinds, "anchor").withColumn("shard", F.when(
        F.col("kinds") > shard_fragments, F.pmod("content", F.ceil(F.col("kinds") / shard_fragments))).otherwise(-1))
    wanted = dealt.select("at.row_key", F.struct("anchor", "content", "copies", "shard", "at.windows", "at.start",
                                                 (F.col("at.windows") + length - 1).alias("size")).alias("fragment"))
    wanted = wanted.groupBy("row_key").agg(F.collect_list("fragment").alias("fragments"))
    cut = docs.dropDuplicates(["row_key"]).join(wanted, "row_key").mapInArrow(
        cut_out, "anchor long, content long, copies long, shard long, windows long, bytes binary")
    compared = stored(cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        shard_repeats(length), REPEATS), "compared-fragments")

    # Windows of anchors that were dealt over several shards: lists for the same range of fingerprints meet.
    merged = compared.where("mark is not null").groupBy("place").applyInArrow(_merge, "anchor long, content long, start long, windows long")
    runs = compared.where("mark is null").select("anchor", "content", "start", "windows").unionByName(merged)
    partly = mixed.select("row_key", "anchor", "content", F.col("start").alias("from")).join(runs, ["anchor", "content"]).select(
        "row_key", (F.col("from") + F.col("start")).alias("start"), "windows")
    own = found.where("anchor is null").select("row_key", "start", "windows")
    return whole.unionByName(partly).unionByName(own)


def _merge(rows: pa.Table) -> pa.Table:
    """The windows whose fingerprint at least two shards hold."""
    marks = np.sort(rows["mark"].to_numpy())
    own = rows["mark"].to_numpy()
    shared = np.searchsorted(marks, own, "right") - np.searchsorted(marks, own, "left") > 1
    return rows.filter(pa.array(shared)).select(["anchor", "content", "start", "windows"])


def _without(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            spans = piece.rows.column("spans")
            out = []
            for i, (a, b) in enumerate(zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist(), strict=True)):
                text, runs, removed, kept, at = piece.data[a:b], 0, 0, hashlib.sha256(), 0
                if spans[i].is_valid:
                    inner = spans[i].values
                    start, windows = inner.field("start").to_numpy(), inner.field("windows").to_numpy()
                    depth = np.zeros(b - a + 1, np.int32)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + windows + length - 1, -1)
                    edges = np.diff(np.concatenate([[0], np.cumsum(depth[:-1]) > 0, [0]]).astype(np.int8))
                    for s, e in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist(), strict=True):
                        kept.update(text[at:s])
                        runs, removed, at = runs + 1, removed + e - s, e
                kept.update(text[at:])
                out.append((b - a, removed, runs, kept.hexdigest()))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return remove


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_fragments: int = SHARD_FRAGMENTS) -> DataFrame:
    """What is left of every text once all repeated strings are taken out: sizes and a digest of the remaining bytes.

    Null and empty texts, and texts shorter than `length`, lose nothing. Rows that are equal are copies of one another.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    spans = repeated_spans(keyed.select("row_key", "text"), length, shard_fragments=shard_fragments)
    spans = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "row_key", "left").mapInArrow(
        _without(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that repeat a string of 200 bytes or more from anywhere in the corpus."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
