"""Each corpus operator against a brute-force version or a round trip, and on odd rows.

All texts here are made up for the tests, personal data included.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from warestar.llm import contamination, language, lines, neardup, packing, quality, repeats, surrogates, topk
from warestar.llm.blocks import blocks
from warestar.llm.editdistance import within
from warestar.llm.pages import extract, fit
from warestar.llm.texts import pieces
from warestar.llm.tokens import WordTokens

WORDS = "time river stone cloud paper green seven walk light door winter table music north apple bridge".split()
SCHEMA = "doc_id long, text string, n_chars int, row_key string, document string, component int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n))


def odd_docs(spark, extra: tuple[str | None, ...] = ()):
    """Null, empty, wordless, short, long and repeated texts, with columns named like those the operators add."""
    texts = [None, "", " \n\n ", "x", "é", "日本語", "one two", prose(1, 5000), prose(2, 80), prose(2, 80), None, "", *extra]
    rows = [(i, t, len(t or ""), "k", None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, prose(3, 40), None, None, None, None)], SCHEMA)


def edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_within_a_band():
    draw = random.Random(4)
    pairs = []
    for _ in range(600):
        a = [draw.choice(b"abc") for _ in range(draw.randint(0, 25))]
        b = [draw.choice(b"abc") if draw.random() < 0.1 else c for c in a if draw.random() > 0.05]
        pairs.append((bytes(a), bytes(b)))
    for most in (1, 2, 3):
        assert within(*zip(*pairs, strict=True), most).tolist() == [edits(a, b) <= most for a, b in pairs]


@pytest.mark.parametrize("shard_fragments", [8000, 2])
def test_repeats_equal_brute_force(spark, shard_fragments):
    shared = [prose(k, 60) for k in (5, 6)]
    texts = [prose(k, 30) + shared[k % 2][k:400 + k] + prose(50 + k, 40) for k in range(12)] + ["ab" * 400, "é" * 250, None, "", "short"]
    texts += texts[:2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        kept = bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)
        expected[k] = (len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    found = repeats.without_repeats(docs, shard_fragments=shard_fragments).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("compared", [32, 2])
def test_lines_equal_brute_force(spark, monkeypatch, compared):
    monkeypatch.setattr(lines, "COMPARED", compared)
    draw = random.Random(9)
    made = []
    for _ in range(120):
        line = list("the quick brown fox jumps over it")
        for _ in range(draw.randint(0, 2)):
            line[draw.randrange(len(line))] = draw.choice(["x", "", "yz"])
        made.append("".join(line))
    different = sorted(set(made))
    above = {x: x for x in different}

    def top(x: str) -> str:
        while above[x] != x:
            x = above[x]
        return x

    for i, x in enumerate(different):
        for y in different[:i]:
            if edits(x.encode(), y.encode()) <= 1:
                above[top(x)] = top(y)
    seen, expected = set(), {}
    for k in range(40):
        own = []
        for line in made[3 * k:3 * k + 3]:
            if top(line) not in seen:
                own.append(line)
            seen.add(top(line))
        expected[k] = "\n".join([*own, "short"])
    docs = spark.createDataFrame([(k, "\n".join([*made[3 * k:3 * k + 3], "short"])) for k in range(40)], "doc_id long, text string")
    assert {r.document.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()} == expected


def test_only_near_copies_of_one_document_keep_repeated_lines(spark):
    line = [prose(200 + k, 12) for k in range(60)]
    texts = [line[:10], line[10:20], [*line[:10], line[20]],  # the third is a near copy of the first
             [*line[:7], *line[21:24]], [*line[:3], *line[10:13], line[24]],  # shares much with one or two, but is no copy
             [line[10], *line[30:39]], [line[10], *line[30:39], line[40]]]  # a near copy, but for a line that both have from elsewhere
    docs = spark.createDataFrame([(k, "\n".join(t), 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r.text.split("\n") for r in lines.drop_repeated_lines(spark, docs, "").collect()}
    assert found == dict(enumerate([*texts[:3], line[21:24], [line[24]], line[30:39], [*line[30:39], line[40]]]))


def test_near_duplicates_are_grouped_and_others_are_not(spark):
    base = [prose(k, 120) for k in range(20, 26)]
    near = [" ".join([*b.split()[:60], "changed", *b.split()[61:]]) for b in base]
    half = " ".join(base[0].split()[:60] + prose(99, 60).split())
    docs = spark.createDataFrame(list(enumerate([*base, *near, half])), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in neardup.near_duplicates(docs).collect()}
    assert groups == {**{k: k % 6 for k in range(12)}, 12: 12}


@pytest.mark.parametrize("block", [2048, 64])
def test_near_duplicates_of_a_long_chain_equal_brute_force(spark, monkeypatch, block):
    """Texts on one template, of which each is similar only to the few before and after it, with gaps in between."""
    monkeypatch.setattr(neardup, "BLOCK", block)
    draw, now, texts = random.Random(5), prose(30, 200).split(), []
    for k in range(240):
        for _ in range(9 if k % 12 == 0 else 2):
            now[draw.randrange(60)] = f"new{draw.randrange(10 ** 6)}"
        texts.append(" ".join(now))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarities = neardup.rarity(docs)
    above = list(range(len(texts)))
    for i in range(len(texts)):
        rows = pa.RecordBatch.from_pydict({"one": [texts[i]] * i, "two": texts[:i]}) if i else None
        for j in np.flatnonzero(neardup.similarities(rows, rarities) >= neardup.SIMILARITY) if i else []:
            old, new = max(above[i], above[j]), min(above[i], above[j])
            above = [new if x == old else x for x in above]
    assert 1 < len(set(above)) < len(texts)
    assert {r.doc_id: r.group_id for r in neardup.near_duplicates(docs).collect()} == dict(enumerate(above))


def test_pairs_grow_in_proportion_to_a_group_below_the_threshold(spark):
    """Texts on one template that are not quite near duplicates, and a few near copies among them."""
    counts = []
    for n in (200, 400):
        draw, template = random.Random(n), prose(31, 200).split()
        texts = [" ".join(w if draw.random() > 0.028 else f"new{draw.randrange(10 ** 6)}" for w in template) for _ in range(n)]
        copies = [t + " end" for t in texts[:20]]
        docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, *copies])], "text_key long, text string")
        rarities = neardup.rarity(docs)
        signed = neardup.signatures(docs, rarities)
        nothing = spark.createDataFrame([], "a long, b long")
        counts.append(neardup.unjoined_pairs(signed, nothing, docs, rarities, neardup.SIMILARITY).count())
        groups = {r.doc_id: r.group_id for r in neardup.near_duplicates(docs.withColumnRenamed("text_key", "doc_id")).collect()}
        assert all(groups[n + k] == groups[k] for k in range(20))
    assert counts[1] <= 2.2 * counts[0]


def test_a_near_copy_is_found_among_many_texts_that_are_almost_as_near(spark, monkeypatch):
    """All texts share one bucket; each of the last few is a near copy of one, and little less like hundreds of others."""
    monkeypatch.setattr(neardup, "BLOCK", 100)
    monkeypatch.setattr(neardup, "rarity", lambda docs: np.ones(neardup.COUNTERS, np.float32))
    signatures = neardup.signatures
    monkeypatch.setattr(neardup, "signatures", lambda *a: signatures(*a).withColumn("buckets", F.array_repeat(F.lit(7).cast("long"), neardup.BANDS)))
    draw, template = random.Random(8), prose(32, 200).split()

    def changed(text: list[str], places: range) -> list[str]:
        out = list(text)
        for low in places:
            out[low + draw.randrange(8)] = f"new{draw.randrange(10 ** 6)}"
        return out

    crowd = [changed(template, draw.sample(range(0, 100, 10), 4)) for _ in range(400)]
    texts = [" ".join(t) for t in [*crowd, *(changed(t, range(110, 190, 20)) for t in crowd[:30])]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in neardup.near_duplicates(docs).collect()}
    assert [groups[400 + k] for k in range(30)] == [groups[k] for k in range(30)]


def test_one_near_duplicate_stays_where_ids_are_missing_or_repeated(spark):
    texts = [(k, " ".join([*prose(s, 120).split()[:60], str(k), *prose(s, 120).split()[60:]])) for s in (40, 41) for k in range(3)]
    for ids in ([None] * 6, [7] * 6, [None, 7, 7, None, None, 7]):
        docs = spark.createDataFrame([(i, t) for i, (_, t) in zip(ids, texts, strict=True)], "doc_id long, text string")
        kept = [r.text for r in neardup.keep_one_of_each(spark, docs, "").collect()]
        assert len(kept) == 2 and len({t[:20] for t in kept}) == 2


def test_benchmark_passages_are_found(spark):
    items = [prose(k, 40) for k in range(3)]
    close = items[1].split()
    close[0] = "other"
    texts = [prose(70, 200) + " " + items[0].upper().replace(" ", ", ") + " " + prose(71, 50), " ".join(close),
             " ".join(items[2].split()[:20]), prose(72, 300), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.start for r in contamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0): 200, (1, 1): 0}


def test_short_items_are_found_inside_longer_documents(spark):
    texts = [prose(75, 30) + " Blue, whale " + prose(76, 30), "blue whale", "whale blue", "a blue whale", prose(77, 20) + " one two three four", "blue"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "blue whale"), (1, "one two three four"), (2, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.start for r in contamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0): 30, (1, 0): 0, (3, 0): 1, (4, 1): 20}


def test_passages_with_edited_edges_equal_brute_force(spark):
    """Items whose first or last words are replaced or cut off, in documents of their own."""
    def weights(words: list[str]) -> dict[tuple[str, ...], int]:
        return {tuple(words[i:i + 5]): len("".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))}

    def similarity(a: dict, b: dict) -> float:
        common = sum(w for r, w in a.items() if r in b)
        return common / (sum(a.values()) + sum(b.values()) - common)

    draw = random.Random(8)
    items = [[f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice([12, 20, 40, 150]))] for _ in range(200)]
    texts = []
    for k, item in enumerate(items):
        n = max(1, len(item) // 10)
        other = [f"o{draw.randrange(10 ** 6)}" for _ in range(n + 5)]
        texts.append([other + item[n:], item[:-n] + other, item[n:], item[:-n]][k % 4])
    expected = set()
    for k, (item, text) in enumerate(zip(items, texts, strict=True)):
        asked = weights(item)
        if max(similarity(weights(text[i:i + len(item)]), asked) for i in range(max(1, len(text) - len(item) + 1))) >= 0.8:
            expected.add((k, k))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()} == expected


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 3)
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(size=(300, 8)) * 4).astype(int)
    vectors[10:20] = vectors[0]
    rows = spark.createDataFrame([(k, [x / 256 for x in v]) for k, v in enumerate(vectors.tolist())] + [(900, None), (950, [float("nan")] * 8)],
                                 "vec_id long, embedding array<double>")
    whole = topk.whole_numbers(rows)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(whole, whole.where("vec_id % 30 = 0"), 5).collect()}
    expected = {}
    for q in range(0, 300, 30):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        expected |= {(q, rank): (k, scores[k]) for rank, k in enumerate(best, 1)}
    assert found == expected


def test_top_k_of_repeated_ids_and_unequal_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, [1, 1]), (3, [0, 4]), (4, [9, 9, 9]), (5, [1, 0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in topk.top_k(vectors, vectors, 3).collect())
    expected = []
    different = {(i, tuple(v)) for i, v in rows if v}
    for query in {i for i, _ in different}:
        scores = sorted((-sum(a * b for a, b in zip(u, v, strict=True)), j) for i, u in different for j, v in different
                        if i == query and j != query and len(u) == len(v))
        expected += [(query, rank, j, -score) for rank, (score, j) in enumerate(scores[:3], start=1)]
    assert found == sorted(expected)


def test_token_ids_equal_those_of_the_tokenizer(spark):
    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    odd = ["", " ", "it's 'll we'LL o'clock 'twas ''s", "a1b22 3.14", "ÀÉ×÷ß ſ K İ", "a\u00a0b\u2028c\u0085d", "\x00\x1c\x1f\x7f", "<|endoftext|> <|x", "日本語 кот",
           "e\u0301 \ufb01", "tab\there\n\nend", "don't", "'", "x'", "a'sb", "'re've", "\u00aa\u00b2\u00bd", "_a_ $5.00", *(prose(k, 50) for k in range(3))]
    texts = odd + [r.text or "" for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text").collect()]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    encoder = WordTokens(path)
    found = [ids.tolist() for piece in pieces([batch]) for ids in encoder.encode(piece.data, piece.bounds)]
    for text, ids in zip(texts, found, strict=True):
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:100]


def test_packing_keeps_every_token_once_without_gaps(spark):
    docs = odd_docs(spark, tuple(prose(k, 50 * k) for k in range(30)))
    rows = packing.pack(docs, packing.tokenizer_path()).toPandas()
    by_sequence = rows.sort_values("offset").groupby("sequence_id")
    assert (by_sequence.offset.apply(list) == by_sequence.length.apply(lambda x: [0, *np.cumsum(x)[:-1]])).all()
    assert by_sequence.length.sum().isin([2 ** k for k in range(12)]).all()
    once = rows[rows.doc_id.notna() & (rows.doc_id != 8)].groupby("doc_id")
    assert (once.length.sum() == once.doc_tokens.first()).all()
    assert once.ngroups == docs.where("doc_id != 8").count()
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    ids = {k: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for k, t in texts.items()}
    for r in rows[rows.doc_id.notna()].itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()), r


def test_packing_joins_documents_on_the_same_subject_from_all_over_the_corpus(spark):
    """Made-up texts on 100 subjects, 12 each, so far apart that few of a subject lie within a shard of each other."""
    vocabulary = sorted(w for w in Tokenizer.from_file(packing.tokenizer_path()).get_vocab() if w.isascii() and w.isalpha() and w.islower() and len(w) > 5)
    draw = random.Random(5)
    special = draw.sample(vocabulary, 1300)
    common, subjects = special[:300], [special[300 + 10 * k:310 + 10 * k] for k in range(100)]
    texts = [" ".join(draw.choice(subjects[k % 100] if draw.random() < 0.3 else common) for _ in range(160)) for k in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = packing.pack(docs, packing.tokenizer_path()).toPandas()
    rows["subject"] = rows.doc_id % 100
    followed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").subject.apply(lambda x: (x.values[1:] == x.values[:-1]).tolist()).sum()
    assert np.mean(followed) > 0.6


def test_surrogates_are_consistent_and_distinct(spark):
    text = "Mrs. Emma Smith (a.b@site.org) and Mr Smith: +1 (988) 555-2485, 42.144.35.254, 4111 1111 1111 1111."
    docs = odd_docs(spark, (text, text, *(f"mail x{k}@site.org" for k in range(60))))
    found = surrogates.with_surrogates(docs, b"secret").collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts[12] == texts[13] != text
    assert not any(x in texts[12] for x in ("Emma", "Smith", "a.b@", "555-2485", "42.144", "4111 1111"))
    assert texts[12].split()[2].strip(".") == texts[12].split()[6].strip(":")  # both mentions of the family name
    assert surrogates.luhn(texts[12].rsplit(", ", 1)[1])
    mails = [texts[k] for k in range(14, 74)]
    assert len(set(mails)) == 60 and not set(mails) & {f"mail x{k}@site.org" for k in range(60)}
    assert all(texts[k] == t for k, t in ((0, None), (1, ""), (6, "one two")))


def test_surrogates_are_found_for_masked_short_and_accented_values(spark):
    """Made-up values that have few or no surrogates of their own length."""
    short = [c + v for c in "BCDFGHJKLMNP" for v in "aeiou"]
    texts = ["password: ********", "Mrs Øø called", "Mr Éé called", "password: 密码密码密码", *[f"Mr {name} called" for name in short]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, b"test").collect()}
    assert out[0] == texts[0] and "密" not in out[3]
    names = [out[k].split()[1] for k in (1, 2, *range(4, len(texts)))]
    assert len(set(names)) == len(names) and not set(names) & {"Øø", "Éé", *short}
    assert all(name[0].isupper() and name[1:].islower() for name in names)


def test_all_mentions_of_a_name_are_replaced_alike(spark):
    """The people and numbers are made up."""
    texts = ["Mrs Emma Smith called. Smith said that Emma's line, 555.123.4567, was dead. SMITH", "Emma Louise Smith met Karen O'Brien-Jones. Then Jones left.",
             "The Green River rose by 1.234.567.890 drops. Monday came.", "Write to Emma.Smith@site.org, Dr. Smith."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, b"secret").collect()}
    assert not any(x in " ".join(found.values()) for x in ("Emma", "Smith", "SMITH", "Louise", "Karen", "Brien", "Jones", "555.123"))
    one, two = found[0].split(), found[1].split()
    assert one[2] == one[4] == one[-1].capitalize() == two[2] and one[1] == two[0] == one[7].removesuffix("'s")
    assert two[5].split("-")[1].strip(".") == two[7] and two[6] == "Then" and found[2] == texts[2]
    rows = [name for row in surrogates.GIVEN_NAMES.values() for name in row.split()]
    assert len(rows) == len(set(rows))


def test_language_and_quality_on_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "och", "ing"]}
    texts = [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)), lang) for k in range(200) for lang in [draw.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    trees = language.fit(docs.where("doc_id < 150"))
    found = language.identify(docs.where("doc_id >= 150"), trees).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() == 50
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs(spark, ("123 !?",)), trees).collect()}
    assert odd[0] == odd[1] == odd[12] == "und" and odd[5] in ("aa", "bb")

    mixed = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.upper(F.regexp_replace("text", " ", "!! "))).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    ranking = quality.fit(mixed, labels.where("doc_id < 150"))
    ranked = quality.rank(mixed.where("doc_id >= 150"), ranking).join(labels, "doc_id")
    assert ranked.where("predicted = quality").count() == 50
    assert quality.rank(odd_docs(spark), ranking).where("score between 0 and 1").count() == odd_docs(spark).count()


def test_blocks_decode_and_split():
    page = "<p>a&amp;b <b>c</b>d<p>e<br>f<script>var x='</p>'</script><!-- no --><ul><li>g<li>h</ul><p>unfinished &am"
    assert [b.text for b in blocks(page)] == ["a&b cd", "e", "f", "g", "h", "unfinished &am"]


def test_main_text_of_pages(spark):
    story = [prose(k, 25).capitalize() + "." for k in range(4)]
    page = ("<html><body><nav><a href=1>Home</a></nav><div class='ad'>Buy it now.</div><article><h1>Title here</h1>"
            + "".join(f"<p>{p}</p>" for p in story) + "</article><div class='comments'><p>I liked this one.</p></div><footer>Imprint</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<<>")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract(pages, fit(pages)).collect()}
    text = " ".join(["Title here", *story])
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_operators_take_odd_rows_and_empty_tables(spark, rows):
    docs = odd_docs(spark) if rows == "odd" else odd_docs(spark).limit(0)
    n = docs.count()
    assert repeats.without_repeats(docs).count() == n
    assert neardup.near_duplicates(docs).count() == n
    assert surrogates.with_surrogates(docs, b"key").count() == n
    kept = neardup.keep_one_of_each(spark, docs, "")
    assert kept.schema == docs.schema and kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    left = lines.drop_repeated_lines(spark, docs, "")
    assert left.dtypes == docs.dtypes and left.count() == n
    benchmark = spark.createDataFrame([(1, prose(2, 80))], "item_id long, text string")
    assert contamination.contaminated(docs, benchmark).select("doc_id").distinct().count() == (2 if n else 0)
    language.identify(docs, language.fit(docs.withColumn("lang", F.lit(None).cast("string")))).collect()
    packing.pack(docs, packing.tokenizer_path()).collect()
    none = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert topk.top_k(none, none, 5).count() == 0
