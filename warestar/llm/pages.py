"""Main text of web pages by a recurrent labeller of text blocks.

A page is a sequence of text blocks. Each is described by hashed names and marks
of the elements around it, by its hashed words, and by its length and share of
links. A bidirectional LSTM reads the whole sequence and decides on each block,
so that what surrounds a block counts as well. It learns from made-up layouts
filled with texts of the corpus' own pages: no page needs to be labelled.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.blocks import Block, blocks
from warestar.llm.labeller import Labeller
from warestar.llm.texts import pieces, words

PATH_FEATURES, WORD_FEATURES = 512, 32
#: Pages whose texts fill the layouts, and layouts that the labeller learns from.
SAMPLE_PAGES = 200
LAYOUTS = 1500
LONGEST_SAMPLE_PAGE = 50_000

#: Elements that hold the parts of a page, as sites name them; `a|b` are alternatives and `.x` are marks.
CONTENT = "article|main|main article|div .content|div .post|div .entry .content|section .article .body|div .story|div .text|article .post|div .main .content|div #|body"
AROUND = {
    "top": "nav|header|header nav|div .header|div .menu|ul .nav|div .navbar|div .breadcrumb|div .topbar|nav .menu|div .navigation",
    "notice": "div .cookie .notice|div .cookie .banner|div .consent|div .alert|aside .notice|div .notice|div .banner|div .popup|div .modal",
    "advert": "div .ad|div .ads|div .advert|aside .ad|div .sponsored|div .promo|ins .adsbygoogle|div .advertisement|section .promo",
    "side": "aside|div .sidebar|div .widget|aside .related|div .related|section .recommended|div .share|div .social|aside .sidebar|div .toc",
    "form": "form|form .search|div .newsletter form|form .login|div .subscribe|form fieldset|div .form form",
    "comments": "section .comments|div .comments|ol .comment .list|div .comment|section .comment|div .replies|div .disqus|div .responses",
    "bottom": "footer|div .footer|footer .site .footer|div .copyright|footer nav|div .bottom|footer .page",
}
#: Elements inside those parts.
INNER = {"content": "p|p|p|p|p|h1|h2|h3|ul li|blockquote|blockquote p|table tr td|pre|div|", "comments": "p|div .author|li p|div .comment .body p|article p|div .text|h3",
         "form": "label|button|p|select option|legend|", "other": "ul li|ul li|li|p|div|h3|h2|span||"}


def features(pages: list[list[Block]]) -> list[np.ndarray]:
    """A row of numbers for each block of each page."""
    flat = [b for page in pages for b in page]
    out = np.zeros((len(flat), PATH_FEATURES + WORD_FEATURES + 5), np.float32)
    known: dict[tuple[str, ...], np.ndarray] = {}
    for k, b in enumerate(flat):
        row = known.get(b.path)
        if row is None:
            row = np.zeros(PATH_FEATURES, np.float32)
            for mark in b.path:
                row[zlib.crc32(mark.encode()) % PATH_FEATURES] = 1
            known[b.path] = row
        out[k, :PATH_FEATURES] = row
        out[k, -5:] = np.log1p(len(b.text)) / 5, b.linked / len(b.text), b.text[-1] in ".!?:", len(b.path) / 10, 1
    at = 0
    for piece in pieces(iter([pa.RecordBatch.from_pydict({"text": pa.array([b.text for b in flat], pa.string())})])):
        found = words(piece)
        owner = np.repeat(np.arange(len(piece)), np.diff(found.bounds))
        cell = owner * WORD_FEATURES + (found.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
        counts = np.bincount(cell, minlength=len(piece) * WORD_FEATURES).reshape(-1, WORD_FEATURES)
        out[at:at + len(piece), PATH_FEATURES:PATH_FEATURES + WORD_FEATURES] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        at += len(piece)
    return np.split(out, np.cumsum([len(p) for p in pages])[:-1])


def made_up_page(texts: list[str], draw: random.Random) -> tuple[list[Block], list[int]]:
    """A page of random parts in the usual order, and which of its blocks are main text."""
    wraps = draw.choice([(), ("div",), ("div", ".page"), ("div", ".wrapper", "div"), ("div", ".container"), ("main",), ("div", ".site", ".content")])
    order = [*draw.sample(["top", "notice", "advert", "top", "form"], draw.randint(1, 4)), "content",
             *draw.sample(["advert", "side", "comments", "form", "comments", "side"], draw.randint(0, 4)), "bottom"]
    if draw.random() < 0.3:
        order.insert(draw.randint(0, len(order) - 1), "side")
    out, wanted = [], []
    for part in order:
        main = part == "content"
        outer = draw.choice((CONTENT if main else AROUND[part]).split("|")).replace("#", "." + draw.choice(["main", "content", "article"])).split()
        outer = [] if outer == ["body"] else outer
        # Adverts and notices also stand inside of the article.
        inside = [*draw.choice([["article"], ["main"], ["div", ".content"]])] if part in ("advert", "notice", "side", "comments") and draw.random() < 0.2 else []
        inner = INNER["content" if main else part if part in INNER else "other"].split("|")
        for _ in range(draw.randint(2, 14) if main else draw.randint(1, 7)):
            text = draw.choice(texts)
            if not main and draw.random() < 0.7 or main and draw.random() < 0.15:
                text = " ".join(text.split()[:draw.randint(1, 6)])
            linked = len(text) if not main and draw.random() < (0.7 if part in ("top", "side", "bottom") else 0.15) else 0
            out.append(Block(("html", "body", *wraps, *inside, *outer, *draw.choice(inner).split()), text, linked))
            wanted.append(int(main))
    return out, wanted


def fit(pages: DataFrame, layouts: int = LAYOUTS) -> Labeller:
    """Learn from made-up layouts with texts of a bounded number of pages."""
    usable = pages.where(F.length("html").between(1, LONGEST_SAMPLE_PAGE)).select("html").limit(SAMPLE_PAGES)
    texts = [b.text for r in usable.collect() for b in blocks(r.html)] or ["text"]
    draw = random.Random(17)
    made = [made_up_page(texts, draw) for _ in range(layouts)]
    return Labeller(PATH_FEATURES + WORD_FEATURES + 5).fit(features([p for p, _ in made]), [np.array(w, np.float32) for _, w in made])


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """(page_id, url, text, n_chars): main text of every page; empty for a null page and one without main text."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            found = [blocks(page or "") for page in piece.rows.column("html").to_pylist()]
            texts = [" ".join(b.text for b, p in zip(own, chance, strict=True) if p >= 0.5)
                     for own, chance in zip(found, shared.value.predict(features(found)), strict=True)]
            yield pa.RecordBatch.from_arrays([piece.rows.column("page_id"), piece.rows.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, fit(pages))
