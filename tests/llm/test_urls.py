"""Url verdicts: rules against plain string functions, and templates learned from labels. All urls are made up."""

from __future__ import annotations

import random

from warestar.llm.urls import RULES, judged_urls

SCHEMA = "page_id long, url string, host int, template string, bad string, segment int"
LABELS = "host string, path string, bad boolean"


def by_hand(url: str | None) -> tuple[str, str, str | None, str | None]:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_equal_plain_string_functions(spark):
    draw = random.Random(3)
    parts = ["http://", "https://", "://", "A.example", "example", ".net", ".NET", ".com", ".org", "/en/", "/de/", "/fr/", "/", "?", "#", "x", "İ", "\n", "net", ":80"]
    urls = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 7))) for _ in range(1500)]
    urls += [None, "", "no scheme", "http://net", "http://net/", "http://planet/", "http://a.example.net/en/1?q=://b", "http://example.com/de"]
    pages = spark.createDataFrame([(i, u, 1, "t", "b", 2) for i, u in enumerate(urls)], SCHEMA)
    got = {r.page_id: r for r in judged_urls(pages, spark.createDataFrame([], LABELS)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict or "allow"), url


def test_templates_with_bad_pages_are_rejected(spark):
    rows, labels = [], []

    def add(path: str, bad: bool | None) -> None:
        rows.append((len(rows), "http://site.example" + path))
        if bad is not None:
            labels.append(("site.example", path, bad))

    for i in range(200):
        labelled = i % 4 == 0
        add(f"/promo/{i}", True if labelled else None)
        add(f"/ads/{i}", True if labelled else None)
        add(f"/news/{i}/story", (i % 8 == 0) if labelled else None)
        add(f"/about/{i}", None)
    for i in range(3):
        add(f"/rare{i}/x", True)
    add("", None)
    add("//promo///new", None)
    pages = spark.createDataFrame([*rows, (9999, "http://other.example/promo/1"), rows[0], (None, None)], "page_id long, url string")
    got = judged_urls(pages, spark.createDataFrame([*labels, labels[0]], LABELS), rules=RULES).collect()
    assert len(got) == len(rows) + 3
    verdicts = {(r.template, r.verdict) for r in got if r.host == "site.example"}
    assert verdicts == {("/ads|promo/*", "block"), ("/news/*/story", "allow"), ("/about/*", "allow"), ("/*/*", "allow"), ("", "allow")}
    assert {r.verdict for r in got if r.host != "site.example"} == {"allow"}


def test_no_pages(spark):
    assert judged_urls(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0
