"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes is counted on a
sample of its texts. A byte that never followed a context escapes to the next
shorter one, at the cost of the context's escape probability. With the counts
frozen, the code length of a byte depends only on its context and itself, so
the trees are laid out as one table: scoring a text is looking up each of its
bytes and adding up. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm import sampling
from warestar.llm.texts import Piece, pieces, totals

UNDETERMINED = "und"
ORDER = 3
#: Texts of each language that the trees are counted on.
SAMPLE_TEXTS = 500
#: A context seen less often in all languages together is left to the next shorter one.
LEAST_CONTEXT = 24
HELD_OUT = (4, 2)

ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


@dataclass
class ContextTrees:
    """Code lengths in bits for every context node, next symbol and language."""

    languages: list[str]
    symbols: np.ndarray  # of each byte; 0 stands for all bytes that no sample holds
    nodes: np.ndarray  # the deepest counted context for each three symbols
    bits: np.ndarray  # [node * symbols + symbol, language]
    start: int  # the symbol taken to stand before a text

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> ContextTrees:
        languages = sorted(samples)
        texts = {k: [np.frombuffer(t.encode(), np.uint8) for t in samples[k] if t] for k in languages}
        seen = np.zeros(256, bool)
        for x in (x for k in languages for x in texts[k]):
            seen[x] = True
        seen[10] = True
        symbols = np.where(seen, np.cumsum(seen), 0)
        size, start = int(seen.sum()) + 1, int(symbols[10])
        pad = np.full(ORDER, start)
        counts = {}  # language and order: codes of context and symbol, their counts
        for k in languages:
            grams = [np.zeros(0, np.int64)]
            for x in texts[k]:
                s = np.concatenate([pad, symbols[x]])
                grams.append(((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:])
            grams = np.concatenate(grams)
            for order in range(ORDER + 1):
                counts[k, order] = np.unique(grams % size ** (order + 1), return_counts=True)

        # Nodes: contexts of each order that are common enough; the others stand for their suffix.
        bits = [np.empty((0, size, len(languages)))]
        node_of = np.zeros(1, np.int64)
        total = 0
        for order in range(ORDER + 1):
            contexts = np.zeros(size ** order, np.int64)
            for k in languages:
                codes, n = counts[k, order]
                np.add.at(contexts, codes // size, n)
            own = np.flatnonzero(contexts >= LEAST_CONTEXT) if order else np.zeros(1, np.int64)
            suffix = np.arange(size ** order) % max(1, size ** (order - 1))
            shorter = node_of[suffix]
            lower = np.concatenate(bits)[shorter[own]] if order else np.full((1, size, len(languages)), 1 / size)
            place = np.full(size ** order, -1)
            place[own] = np.arange(len(own))
            table = np.zeros((len(own), size, len(languages)))
            for j, k in enumerate(languages):
                codes, n = counts[k, order]
                at = place[codes // size]
                table[at[at >= 0], codes[at >= 0] % size, j] = n[at >= 0]
            bits.append(cls._with_escapes(table, lower))
            node_of = np.where(place >= 0, place + total, shorter)
            total += len(own)
        table = -np.log2(np.concatenate(bits)).astype(np.float32)
        return cls(languages, symbols.astype(np.int32), node_of.astype(np.int32), table.reshape(total * size, len(languages)), start)

    @staticmethod
    def _with_escapes(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probabilities after each context; symbols that never followed it share the escape as `lower` has them.

        The escape counts as often as there are different symbols. A symbol that did follow the context can't come by
        an escape, so the shorter context's probabilities are taken without it.
        """
        followed = counts > 0
        kinds = followed.sum(1, keepdims=True)
        n = counts.sum(1, keepdims=True)
        rest = np.where(followed, 0, lower)
        left = rest.sum(1, keepdims=True)
        escape = np.where(left > 0, kinds / np.maximum(n + kinds, 1), 0)
        known = counts / np.maximum(n, 1) * (1 - escape)
        return np.where(n > 0, known + rest * escape / np.maximum(left, 1e-300), lower)

    def code_lengths(self, piece: Piece) -> np.ndarray:
        """Bits that each text of a piece takes under each language's trees."""
        size = int(self.symbols.max()) + 1
        s = self.symbols[piece.data]
        context = np.zeros(len(s), np.int32)
        starts = piece.bounds[:-1][piece.lengths > 0]
        for back in range(ORDER, 0, -1):
            before = np.full(len(s), self.start, np.int32)
            before[back:] = s[:-back]
            for k in range(back):  # what stands before a text is not part of it
                at = starts + k
                before[at[at < len(s)]] = self.start
            context *= size
            context += before
        # A text shorter than the order leaves the marks of its start in the next one's first bytes, where they are due too.
        rows = self.nodes[context] * size + s
        return np.stack([totals(self.bits[:, j][rows].astype(np.float64), piece.bounds) for j in range(len(self.languages))], 1)


def fit(labelled: DataFrame, per_language: int = SAMPLE_TEXTS) -> ContextTrees:
    """Count the trees on a bounded sample of (doc_id, text, lang); rows without text or language are left out."""
    usable = labelled.where("text is not null and lang is not null").where(
        F.length("text").between(1, sampling.LONGEST_SAMPLE_TEXT))
    samples: dict[str, list[str]] = {}
    for row in sampling.sample_per_key(usable, "lang", "doc_id", per_language).select("lang", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return ContextTrees.fit(samples)


def has_letter(piece: Piece) -> np.ndarray:
    found = totals(ASCII_LETTER[piece.data], piece.bounds) > 0
    for i in np.flatnonzero(~found & (totals(piece.data >= 128, piece.bounds) > 0)):
        text = piece.data[piece.bounds[i]:piece.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(doc_id, lang_pred, score) for every text; `und` and 0 where there is no letter or no language was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for piece in pieces(batches):
            if trees.languages:
                bits = trees.code_lengths(piece)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                known = has_letter(piece)
            else:
                best, score, known = (np.zeros(len(piece), t) for t in (int, float, bool))
            names = [trees.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds.

    Null texts and texts without a letter are `und`; every other text, however short, gets a learned language.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folds, held_out = HELD_OUT
    trees = fit(docs.where(sampling.fold(F.col("doc_id"), folds) != held_out).select("doc_id", "text", "lang"))
    return identify(docs, trees).select(
        "doc_id", (sampling.fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "lang_pred", "score")
