"""HTML pages cut into their text blocks, in time linear in the page's length."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Elements that stay within a block of text; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("iframe noscript object script select style svg template textarea title".split())
# An opening tag ends an open element of its own group, as their end tags may be left out.
ENDS = {**dict.fromkeys(("dd", "dt"), ("dd", "dt")), **dict.fromkeys(("td", "th"), ("td", "th")), "li": ("li",), "tr": ("tr", "td", "th")}
NEAREST = 32  # open elements that describe a block

_MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_QUOTE_OR_END = re.compile(r"=\s*([\"'])|>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    path: tuple[tuple[str, ...], ...]  # the nearest open elements, each as its tag and the words of its class, id and role
    text: str
    linked: int  # characters inside links


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    named = " ".join(next(filter(None, groups), "") for groups in _NAMES.findall(attributes))
    return (tag, *dict.fromkeys(word.lower() for word in _WORDS.findall(named)))


def _tag_end(page: str, at: int) -> int:
    """Where the tag ends, quoted attributes aside; the page's end for a tag that never does."""
    while found := _QUOTE_OR_END.search(page, at):
        if not found[1]:
            return found.end()
        closing = page.find(found[1], found.end())
        if closing < 0:
            break
        at = closing + 1
    return len(page)


def page_blocks(page: str | None) -> list[Block]:
    """The page's blocks of visible text in order.

    Character references are decoded and white space inside a block becomes one
    space. Markup that is never closed hides the rest of the page, as in a browser.
    """
    page = page or ""
    blocks, stack, opened = [], [], Counter()
    pieces, linked, in_link = [], 0, False

    def flush():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(tuple(e for _, e in stack[-NEAREST:]), text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tag):
        while stack:
            name, _ = stack.pop()
            opened[name] -= 1
            if name == tag:
                break

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            piece = html.unescape(page[at:end])
            pieces.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        if found[0] == "<!--":
            close_at = page.find("-->", found.end())
            at = close_at + 3 if close_at >= 0 else len(page)
            continue
        if found[0] in ("<!", "<?"):
            close_at = page.find(">", found.end())
            at = close_at + 1 if close_at >= 0 else len(page)
            continue
        name = _NAME.match(page, end + 1)
        tag, at = name[1].lower(), _tag_end(page, name.end())
        closing = page[end + 1] == "/"
        if tag in HIDDEN:
            if not closing:
                over = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
                at = _tag_end(page, over.end()) if over else len(page)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        if closing:
            if opened[tag] > 0:
                close(tag)
            continue
        if stack and stack[-1][0] == "p":
            close("p")
        if stack and stack[-1][0] in ENDS.get(tag, ()):
            close(stack[-1][0])
            if tag == "tr" and stack and stack[-1][0] == "tr":
                close("tr")
        if tag in VOID:
            continue
        stack.append((tag, _element(tag, page[name.end() : at] if at - name.end() < 2000 else "")))
        opened[tag] += 1
    flush()
    return blocks
