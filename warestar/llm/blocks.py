"""Text blocks of web pages with the tags around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Comments, elements whose content is no text, other tags, and text.
PART = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                  r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?|([^<]+|<)", re.S | re.I)
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PLAIN_WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends where another of its kind, or one of these, starts.
ENDED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
            "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
            "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass
class Block:
    """A run of text without a block element in it, the names and marks of the elements around it, and its characters in links."""

    path: tuple[str, ...]
    text: str
    linked: int


def marks(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words in its class, id and role."""
    if "=" not in attributes:
        return (tag,)
    words = (w for m in MARK.finditer(attributes) for w in PLAIN_WORD.findall((m[1] or m[2] or m[3] or "").lower()))
    return (tag, *("." + w for w in words))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space made single."""
    out, stack, parts, linked = [], [], [], 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            out.append(Block(tuple(w for _, own in stack if _ not in INLINE for w in own), text, min(linked, len(text))))
        parts, linked = [], 0

    for m in PART.finditer(page):
        text = m[5]
        if text is not None:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += len(text)
            continue
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not m[4].endswith("/"):
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE or tag in ENDED_BY.get(stack[-1][0], ())):
                    stack.pop()
            stack.append((tag, marks(tag, m[4])))
    close()
    return out
