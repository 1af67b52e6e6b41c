"""Importance resampling against a version that spells out and hashes every run of words."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from warestar.llm.importance import resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_words string, features int, rank int, _rank string"


def word_runs(text: str | None, longest: int) -> tuple[list[str], int]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def drawn_by_hand(docs, target, percent, longest, buckets, fewest, seed):
    def counts(texts):
        return collections.Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in word_runs(t, longest)[0])

    s, t = counts(x for _, x in docs), counts(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    out, order = {}, []
    for doc_id, text in docs:
        found, n_words = word_runs(text, longest)
        weight = 0
        for f in found:
            b = zlib.crc32(f.encode()) % buckets
            weight += math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n_words >= fewest:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[:percent * len(order) // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_spelled_out_runs(spark, longest):
    draw = random.Random(longest)
    vocabulary = ["The", "the", "ÉTÉ", "été", "naïve", "日本", "x1", "10", "a", "river", "Stone", "extraordinarily" * 9]
    texts = [draw.choice([" ", "  ", ", ", "\n", "_", "\x00"]).join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "  ...  ", "word", "two words", texts[0], "river " * 20_000]
    docs = list(enumerate(texts))
    target = ["the river the river", None, "Stone été", ""]
    frame = spark.createDataFrame([(i, t, "n", 1, 2, "r") for i, t in docs], SCHEMA)
    got = resampled(frame.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
                    percent=30, longest=longest, buckets=97, fewest_words=5, seed=7)
    assert {r.doc_id: [r.n_features, r.weight, r["score"], r["rank"]] for r in got.collect()} == drawn_by_hand(docs, target, 30, longest, 97, 5, 7)


def test_empty_tables_and_missing_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    target = spark.createDataFrame([("a b c",)], "text string")
    assert resampled(nothing, target).count() == 0
    rows = spark.createDataFrame([(None, "a b", *[None] * 4), (1, "a b", *[None] * 4), (1, "a b", *[None] * 4)], SCHEMA)
    for against in (target, nothing):
        got = resampled(rows, against, percent=100, fewest_words=1).collect()
        assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.weight for r in got}) == 1
