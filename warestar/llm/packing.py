"""Packing of documents into training sequences next to documents on the same subject.

Tokens are counted over all documents. Each document is filed under the token
that tells most about it, of those that enough documents hold to fill a sequence.
In this order documents are dealt over tasks, so that related ones lie together
wherever they stood, and a subject of very many documents spreads over tasks.

There they are taken in shards of a few hundred, each with an inverted index
of its tokens. The document at hand fills a sequence; where it ends, the unused
document of the shard that BM25 ranks highest for it follows, and so on until
the sequence is full. What did not fit goes on in the next sequence, so that
sequences have no gaps. The tokens left at the end of a partition make up
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import stored
from warestar.llm.texts import pieces
from warestar.llm.tokens import WordTokens

SEQUENCE = 2048
#: Follows every document.
END = 1
SHARD_DOCUMENTS = 512
SHARD_TOKENS = 1 << 20
#: A token names a subject if so many documents hold it.
SUBJECT_DOCUMENTS = 8
#: The usual constants of BM25.
SATURATION, LENGTH_SHARE = 1.2, 0.75


@dataclass
class Corpus:
    """How many documents hold each token, how many there are, and their mean length."""

    held: np.ndarray
    documents: int
    mean_length: float

    @functools.cached_property
    def rarity(self) -> np.ndarray:
        """BM25's weight of each token; those that most documents hold say nothing."""
        return np.maximum(np.log((self.documents - self.held + 0.5) / (self.held + 0.5)), 0)


class Index:
    """An inverted index of a shard: for each token, the documents that hold it with their BM25 weights."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        n = len(documents)
        lengths = np.array([len(x) for x in documents])
        owner = np.repeat(np.arange(n), lengths)
        keys, times = np.unique(np.concatenate(documents).astype(np.int64) * n + owner, return_counts=True)
        terms, self._documents = keys // n, keys % n
        self._terms, first = np.unique(terms, return_index=True)
        self._bounds = np.append(first, len(terms))
        held = np.diff(self._bounds)
        rarity = np.where(held > 1, corpus.rarity[self._terms], 0)  # a token of one document leads to no other
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / corpus.mean_length)
        self._weights = np.repeat(rarity, held) * times * (SATURATION + 1) / (times + norm[self._documents])
        by_document = np.argsort(self._documents, kind="stable")
        telling = by_document[np.repeat(rarity > 0, held)[by_document]]
        self._own = np.repeat(np.arange(len(held)), held)[telling]
        self._own_bounds = np.searchsorted(self._documents[telling], np.arange(n + 1))
        self._n = n

    def scores(self, document: int) -> np.ndarray:
        """BM25 scores of all documents for the tokens of one of them."""
        terms = self._own[self._own_bounds[document]:self._own_bounds[document + 1]]
        start, size = self._bounds[terms], self._bounds[terms + 1] - self._bounds[terms]
        ends = np.cumsum(size)
        at = np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self._documents[at], self._weights[at], self._n)


class Packer:
    """Lays documents end to end and cuts them where sequences are full."""

    def __init__(self, first_sequence: int):
        self._sequence, self._offset = first_sequence, 0
        self._open: list[tuple] = []  # pieces of the sequence that is not full yet
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            size = min(len(ids) - start, SEQUENCE - self._offset)
            self._open.append((doc_id, start, ids[start:start + size], len(ids), self._offset))
            start, self._offset = start + size, self._offset + size
            if self._offset == SEQUENCE:
                self._close(self._open)
                self._open, self._offset = [], 0

    def _close(self, parts: list[tuple]) -> None:
        self.rows += [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), whole, self._sequence, offset)
                      for doc_id, start, ids, whole, offset in parts]
        self._sequence += 1

    @property
    def room(self) -> int:
        """Tokens that the open sequence still takes."""
        return SEQUENCE - self._offset

    def finish(self) -> None:
        """Cut what is left into sequences of lengths that are powers of two, longest first."""
        left, parts = self._offset, self._open
        while left:
            size, own, rest, offset = 1 << (left.bit_length() - 1), [], [], 0
            for doc_id, start, ids, whole, _ in parts:
                take = min(len(ids), size - offset)
                if take:
                    own.append((doc_id, start, ids[:take], whole, offset))
                if take < len(ids):
                    rest.append((doc_id, start + take, ids[take:], whole, 0))
                offset += take
            self._close(own)
            left, parts = left - size, rest
        self._open, self._offset = [], 0


def pack_shard(packer: Packer, doc_ids: list, documents: list[np.ndarray], corpus: Corpus) -> None:
    """Pack all documents of a shard, each followed by the unused one that suits the seed best.

    The seed is the document that stands first in a sequence. Where it has no neighbour left that is at least half as
    near as its first one was, the next document becomes the seed of the rest.
    """
    index = Index(documents, corpus)
    unused = np.ones(len(documents), bool)
    lengths = np.array([len(x) for x in documents])
    following, scores, seed, nearest = 0, None, None, 0.0
    while unused.any():
        if seed is None:
            while not unused[following]:
                following += 1
            chosen, far = following, True
        else:
            first = scores is None
            if first:
                scores = index.scores(seed)
            chosen = int(np.where(unused, scores, -1).argmax())
            if first:
                nearest = scores[chosen]
            far = scores[chosen] < nearest / 2
        unused[chosen] = False
        room = packer.room
        packer.add(doc_ids[chosen], documents[chosen])
        if far or lengths[chosen] >= room:
            seed, scores = chosen, None


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordTokens:
    """A Python worker runs many tasks; the words it has met stay known to the next one."""
    return WordTokens(tokenizer)


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the tokens of each text and the one that ends it, four bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for piece in pieces(batches):
            ids = [np.append(x, np.uint32(END)).astype("<u4").tobytes() for x in encoder.encode(piece.data, piece.bounds)]
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A few rows at a time with their tokens."""
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
            rows = batch.slice(start, SHARD_DOCUMENTS)
            yield rows, [np.frombuffer(x, "<u4") for x in rows.column("ids").to_pylist()]


def _distinct(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different tokens: the document's number, the token and how often it occurs there."""
    owner = np.repeat(np.arange(len(documents), dtype=np.uint64), [len(x) for x in documents])
    keys, times = np.unique((owner << np.uint64(32)) | np.concatenate(documents), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), times


def count_tokens(tokens: DataFrame) -> Corpus:
    """Counts over all documents; what reaches the driver is as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, size = np.zeros(0, np.int64), 0, 0
        for _, documents in _few(batches):
            own = np.bincount(_distinct(documents)[1], minlength=len(held))
            own[:len(held)] += held
            held, n, size = own, n + len(documents), size + sum(map(len, documents))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [n, size]))], ["token", "n"])

    rows = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    token, n = rows["token"].to_numpy(), rows["n"].to_numpy()
    held = np.zeros(max(token.max(initial=0) + 1, 1), np.int64)
    held[token[token >= 0]] = n[token >= 0]
    documents, size = int(n[token == -1].sum()), int(n[token == -2].sum())
    return Corpus(held, documents, size / max(documents, 1))


def subjects(documents: list[np.ndarray], corpus: Corpus) -> np.ndarray:
    """The token of each document that tells most about it, of those that name a subject.

    That is the rarest one that the document repeats. How often it does makes no difference, so that documents with the
    same vocabulary agree on a token.
    """
    owner, token, times = _distinct(documents)
    score = np.where(corpus.held[token] >= SUBJECT_DOCUMENTS, corpus.rarity[token] * np.minimum(times, 2), 0)
    first = np.searchsorted(owner, np.arange(len(documents)))
    best = np.flatnonzero(score == np.maximum.reduceat(score, first)[owner])
    return token[best[np.searchsorted(owner[best], np.arange(len(documents)))]]


def by_subject(tokens: DataFrame, corpus: Corpus) -> DataFrame:
    """(doc_id, ids) with related documents next to each other, in an order that a repeated task finds again.

    A subject that more documents hold than a shard takes is dealt over as many more tasks.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, documents in _few(batches):
            found = subjects(documents, corpus)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found), pa.array(corpus.held[found] // SHARD_DOCUMENTS + 1)],
                                             ["doc_id", "ids", "subject", "parts"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    filed = tokens.mapInArrow(file, f"doc_id {kind}, ids binary, subject long, parts long").withColumn("place", F.xxhash64("doc_id", "ids"))
    return filed.repartition("subject", F.pmod("place", "parts")).sortWithinPartitions("subject", "place").select("doc_id", "ids")


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    A null text counts as an empty one, which takes up the one token that ends it. Repeated rows are packed as often as
    they occur. `tokenizer` is the path of a tokenizer file that every executor can open.
    """
    tokens = stored(encoded(docs, tokenizer), "tokens")
    corpus = count_tokens(tokens)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(x.split()[0] for x in PIECES.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40)
        doc_ids, documents, size, id_type = [], [], 0, None

        def done() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * 7
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type] + [pa.int64()] * 6, strict=True)], names)

        for rows, found in _few(batches):
            id_type = rows.schema.field("doc_id").type
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), found, strict=True):
                doc_ids.append(doc_id)
                documents.append(ids)
                size += len(ids)
                if len(documents) == SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                    pack_shard(packer, doc_ids, documents, corpus)
                    doc_ids, documents, size = [], [], 0
                    yield done()
        if documents:
            pack_shard(packer, doc_ids, documents, corpus)
        packer.finish()
        if packer.rows:
            yield done()

    return by_subject(tokens, corpus).mapInArrow(run, f"doc_id {kind}, {PIECES}")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path())
