"""Removal of lines that repeat, word for word or nearly so.

Two lines one edit apart are equal in their first or in their second half. So a
line is filed under its length and the hash of each half, and looks up the
halves that a line of the same length, or one byte shorter, would have. What
meets under a key is compared by edit distance. Where very many lines share a
half, they are filed anew under all that is left of them without one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.components import connected_components
from warestar.llm.editdistance import within
from warestar.llm.neardup import SIMILARITY, rarity, similar
from warestar.llm.storage import row_key, stored
from warestar.llm.texts import SpanHashes, mix, pieces, spans_where

EDITS = 1
#: Shorter lines, in bytes, are headings, list marks and the like, and stay.
SHORTEST = 20
#: Lines under one key up to which all of them are compared with each other.
COMPARED = 32


def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line: its text's key, its number there and its own key."""
    for piece in pieces(batches):
        starts, ends = spans_where(piece.data != 10, piece.bounds)
        breaks = np.concatenate([[0], np.cumsum(piece.data == 10)])
        owner = np.searchsorted(piece.bounds, starts, "right") - 1
        number = breaks[starts] - breaks[piece.bounds[owner]]
        keys = SpanHashes(piece.data).of(starts, ends)
        long = ends - starts >= SHORTEST
        yield pa.RecordBatch.from_arrays(
            [piece.rows.column("row_key").take(pa.array(owner[long])), pa.array(number[long].astype(np.int32)),
             pa.array(keys[long].view(np.int64)), piece.rows.column("doc_id").take(pa.array(owner[long]))],
            ["row_key", "line", "line_key", "doc_id"])


def _key(*parts: np.ndarray) -> np.ndarray:
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = mix(out + np.asarray(part).astype(np.uint64))
    return out


def half_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the halves of each different line of a few megabytes; `looks` where it seeks a shorter line."""
    for piece in pieces(batches):
        starts, ends = spans_where(piece.data != 10, piece.bounds)
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        hashes = SpanHashes(piece.data)
        keys, first = np.unique(hashes.of(starts, ends), return_index=True)
        starts, ends = starts[first], ends[first]
        size = ends - starts
        half, other = starts + size // 2, starts + (size - 1) // 2
        found = [_key(size, 1, hashes.of(starts, half)), _key(size, 2, hashes.of(half, ends)),
                 _key(size - 1, 1, hashes.of(starts, other)), _key(size - 1, 2, hashes.of(other + 1, ends))]
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.tile(keys.view(np.int64), 4)),
             pa.array(np.repeat([False, False, True, True], n))], ["key", "line_key", "looks"])


def rest_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each line without one of its bytes: with its place, for changed bytes, and without, for missing ones."""
    for piece in pieces(batches, "line", 1 << 16):
        owner = np.repeat(np.arange(len(piece)), piece.lengths)
        start, end, at = piece.bounds[:-1][owner], piece.bounds[1:][owner], np.arange(len(piece.data))
        hashes = SpanHashes(piece.data)
        rest = mix(hashes.raw(start, at) + hashes.moved(hashes.raw(at + 1, end), at - start))
        whole = hashes.of(piece.bounds[:-1], piece.bounds[1:])
        line = piece.rows.column("line_key").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([_key(end - start, 3 + at - start, rest), _key(end - start - 1, 2, rest), _key(piece.lengths, 2, whole)]).view(np.int64)),
             pa.array(np.concatenate([line[owner], line[owner], line])), pa.array(np.arange(2 * len(owner) + len(line)) >= 2 * len(owner))],
            ["key", "line_key", "whole"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed lines of each text."""
    for piece in pieces(batches):
        wanted = piece.rows.column("wanted").to_pylist()
        keys, lines = [], []
        for i, numbers in enumerate(wanted):
            own = piece.data[piece.bounds[i]:piece.bounds[i + 1]].tobytes().split(b"\n")
            keys += [w["line_key"] for w in numbers]
            lines += [own[w["line"]].decode() for w in numbers]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lines, pa.string())], ["line_key", "line"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "one"):
        one, two = ([x.encode() for x in piece.rows.column(c).to_pylist()] for c in ("one", "two"))
        yield piece.rows.select(["a", "b"]).take(pa.array(np.flatnonzero(within(one, two, EDITS))))


def near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(a, b): links between the keys of different lines that are one edit apart.

    `firsts` has one place (row_key, line) for each line_key.
    """
    halves = stored(docs.select("text").mapInArrow(half_keys, "key long, line_key long, looks boolean").distinct(), "halves")
    sizes = halves.groupBy("key").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"), F.count("*").alias("n"),
                                      F.min("looks").alias("idle")).where("low < high and not idle").select("key", "n")
    met = stored(halves.join(sizes, "key"), "met-halves")
    few, many = met.where(F.col("n") <= COMPARED), met.where(F.col("n") > COMPARED)
    # A line that only looks for shorter ones has nothing to find among others that do.
    pairs = few.select("key", F.col("line_key").alias("a"), "looks").join(
        few.where("not looks").select("key", F.col("line_key").alias("b")), "key").where("a != b and (looks or a > b)")
    pairs = stored(pairs.select("a", "b").distinct(), "line-pairs")

    crowded = many.select("line_key").distinct()
    needed = pairs.select(F.col("a").alias("line_key")).union(pairs.select("b")).union(crowded).distinct()
    places = firsts.join(needed, "line_key").groupBy("row_key").agg(F.collect_list(F.struct("line", "line_key")).alias("wanted"))
    lines = stored(docs.dropDuplicates(["row_key"]).join(places, "row_key").mapInArrow(_cut, "line_key long, line string"), "lines")

    rests = lines.join(crowded, "line_key").mapInArrow(rest_keys, "key long, line_key long, whole boolean").distinct()
    # Lines that lack a byte compared with others are the middle of a star; those with the same byte changed are all alike.
    heads = rests.groupBy("key").agg(F.max(F.struct("whole", "line_key")).alias("head"), F.count("*").alias("n")).where("n > 1").select(
        "key", F.col("head.line_key").alias("b"))
    pairs = pairs.union(rests.join(heads, "key").where("line_key != b").select(F.col("line_key").alias("a"), "b").distinct())
    one = lines.select(F.col("line_key").alias("a"), F.col("line").alias("one"))
    two = lines.select(F.col("line_key").alias("b"), F.col("line").alias("two"))
    return pairs.distinct().join(one, "a").join(two, "b").mapInArrow(_verified, "a long, b long")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts, counts = [], []
        for text, repeated in zip(piece.rows.column("text").to_pylist(), piece.rows.column("repeated").to_pylist(), strict=True):
            lines = [] if text is None else text.split("\n")
            gone = set(repeated or ())
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            counts.append((len(lines), len(gone)))
        n, gone = zip(*counts, strict=True)
        yield pa.RecordBatch.from_arrays(
            [piece.rows.column("document"), pa.array(texts, pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64())],
            ["document", "text", "n_lines", "n_removed"])


def _cut_texts(rows: DataFrame) -> DataFrame:
    """(document, text, n_lines, n_removed) for rows (document, text, repeated)."""
    return rows.select("document", "text", "repeated").mapInArrow(
        _without, f"document {rows.schema['document'].dataType.simpleString()}, text string, n_lines long, n_removed long")


def near_copies(keyed: DataFrame, places: DataFrame, marks: DataFrame) -> DataFrame:
    """(row_key, source): documents that are near copies of the one in which most of their lines first stand.

    `marks` has the repeated lines (row_key, line, source). What counts is the similarity of what is left of both
    documents without the lines that either has from elsewhere, as that is what a search for near duplicates will see.
    """
    total = places.groupBy("row_key").agg(F.count_distinct("line").alias("total"))
    main = marks.where("row_key != source").groupBy("row_key", "source").agg(F.count_distinct("line").alias("n")).groupBy("row_key").agg(
        F.max(F.struct("n", "source")).alias("main"))
    likely = stored(main.join(total, "row_key").where("2 * main.n > total").select("row_key", "main.source"), "likely-copies")
    nodes = likely.select("row_key").union(likely.select("source")).distinct()
    foreign = marks.join(likely.withColumnRenamed("source", "copied"), "row_key", "left").where("copied is null or source != copied").groupBy(
        "row_key").agg(F.collect_set("line").alias("repeated"))
    left = keyed.join(nodes, "row_key", "left_semi").dropDuplicates(["row_key"]).join(foreign, "row_key", "left")
    left = stored(_cut_texts(left.withColumn("document", F.struct("row_key"))).select(F.col("document.row_key").alias("text_key"), "text"), "left-texts")
    pairs = likely.select(F.col("row_key").alias("a"), F.col("source").alias("b"))
    return similar(pairs, left, rarity(keyed), SIMILARITY).select(F.col("a").alias("row_key"), F.col("b").alias("copied"))


def without_repeated_lines(docs: DataFrame, spare_copies: bool = False) -> DataFrame:
    """(document, text, n_lines, n_removed): every document's other columns and its text without repeated lines.

    Of a class of lines, equal or linked by single edits, the first stays: the one in the document with the smallest id.
    Null and empty texts stay as they are, and equal rows are treated alike. With `spare_copies`, a near copy of another
    document keeps the lines that it has from there, so that it can still be found and dropped as a whole.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = stored(keyed.mapInArrow(find_lines, f"row_key long, line int, line_key long, doc_id {kind}"), "places")
    firsts = places.groupBy("line_key").agg(F.min(F.struct("doc_id", "row_key", "line")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts, "first-lines")
    classes = connected_components(near_lines(keyed, firsts.select("line_key", "first.row_key", "first.line")))
    known = firsts.join(classes.withColumnRenamed("node", "line_key"), "line_key", "left").where(
        "n > 1 or component is not null").withColumn("component", F.coalesce("component", "line_key"))
    kept = known.groupBy("component").agg(F.min("first").alias("kept"))
    marks = places.join(known.join(kept, "component").select("line_key", "kept"), "line_key").where(
        "not (row_key = kept.row_key and line = kept.line)").select("row_key", "line", F.col("kept.row_key").alias("source"))
    if spare_copies:
        marks = stored(marks, "repeated-lines")
        copies = stored(near_copies(keyed, places, marks), "near-copies")
        marks = marks.join(copies, "row_key", "left").where("copied is null or source != copied")
    repeated = marks.groupBy("row_key").agg(F.collect_set("line").alias("repeated"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text", row_key().alias("row_key"))
    return _cut_texts(whole.join(repeated, "row_key", "left"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has already had."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "document.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without repeated lines but for near copies of whole documents; their n_chars follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    kinds = dict(docs.dtypes)
    return without_repeated_lines(docs, spare_copies=True).select(
        *[new.get(c, F.col(f"document.`{c}`")).cast(kinds[c]).alias(c) for c in docs.columns])
