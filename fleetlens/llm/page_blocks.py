"""Web pages as blocks of text, each with what its place in the page says about it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td
    tfoot th thead tr ul
""".split())
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page, and is not markup either.
RAW_TAGS = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements whose content is no text of the page.
UNREAD_TAGS = frozenset("audio button canvas datalist head map noscript object select svg template video".split())
#: Elements that end where one of these begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "p": BLOCK_TAGS,
}
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
#: Elements inside so many others are read as if they were not there, as browsers do.
DEEPEST = 512

#: Elements and roles beside the main text, and those around it.
BESIDE_TAGS = frozenset("aside dialog footer menu nav search".split())
BESIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
AROUND_TAGS = frozenset(["article", "main"])
#: All elements that say something without attributes.
MARKING_TAGS = BESIDE_TAGS | AROUND_TAGS | {"form", "header"}
#: Words in the class or id of elements beside the main text, and of those around it.
BESIDE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    discussion disqus footer gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription toolbar
""".split())
AROUND_WORDS = frozenset("article articlebody content entry main post story".split())
#: A class name with one of these says what an element has or lacks, not what it is.
STATE_WORDS = frozenset("closed has hide is no not open show with without".split())
#: Around the main text and what is beside it alike, if both are named.
WRAP_WORDS = frozenset("layout wrap wrapper".split())

#: What the place of a block says: beside the main text, nothing, or in it.
BESIDE, UNKNOWN, INSIDE = -1, 0, 1

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>")
_ATTRIBUTE = re.compile(
    r"(?<![^\s\"'/])(class|id|role|itemprop|hidden|aria-hidden|style)(?=[\s=/]|$)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?", re.I
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    #: The share of its characters that stand in links.
    linked: float
    tag: str
    place: int
    #: Numbers of the elements around the block's own one, innermost first.
    around: tuple[int, ...]


class _Element(NamedTuple):
    tag: str
    number: int
    place: int
    #: Whether elements inside can't change the place any more.
    final: bool
    unread: bool


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as ``("text", text, "")``, ``("open", tag, attributes)`` and ``("close", tag, "")``."""
    at, size = 0, len(page)
    while at < size:
        sign = page.find("<", at)
        if sign < 0:
            sign = size
        if sign > at:
            yield "text", page[at:sign], ""
        if sign == size:
            return
        following = page[sign + 1 : sign + 2]
        if following.isascii() and following.isalpha() or following == "/" and page[sign + 2 : sign + 3].isalpha():
            found = _TAG.match(page, sign)
            if found:
                at, closes, tag, attributes = found.end(), found[1], found[2].lower(), found[3]
            else:  # a quote that never ends
                end = page.find(">", sign)
                if end < 0:
                    return
                head = page[sign + 1 : end]
                at, closes, attributes = end + 1, head.startswith("/"), ""
                tag = re.split(r"[\s/]", head.lstrip("/"), maxsplit=1)[0].lower()
            yield ("close", tag, "") if closes else ("open", tag, attributes)
            if tag in RAW_TAGS and not closes:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
                at = end.start() if end else size
        elif following in ("!", "?", "/"):
            comment = page.startswith("<!--", sign)
            end = page.find("-->", sign + 2) if comment else page.find(">", sign)
            if end < 0:
                return
            at = end + (3 if comment else 1)
        else:
            yield "text", "<", ""
            at = sign + 1


def _names(value: str) -> Iterator[set[str]]:
    for name in value.split():
        words = {word.lower() for word in _WORDS.findall(name)}
        if not (words & STATE_WORDS or words & WRAP_WORDS and words & AROUND_WORDS):
            yield words


def _opened(tag: str, attributes: str, number: int, outer: _Element | None) -> _Element:
    place, final, unread = (outer.place, outer.final, outer.unread) if outer else (UNKNOWN, False, False)
    unread = unread or tag in UNREAD_TAGS or tag in RAW_TAGS
    if final or unread or tag in ("html", "body") or not attributes and tag not in MARKING_TAGS:
        return _Element(tag, number, place, final, unread)
    given = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = [words for key in ("class", "id", "itemprop") for words in _names(html.unescape(given.get(key, "")))]
    hidden = "hidden" in given or given.get("aria-hidden", "").lower() == "true" or "display:none" in given.get("style", "").replace(" ", "").lower()
    beside = hidden or tag in BESIDE_TAGS or given.get("role", "").lower() in BESIDE_ROLES or any(words & BESIDE_WORDS for words in names)
    if beside:
        return _Element(tag, number, BESIDE, True, False)
    if tag in AROUND_TAGS or given.get("role", "").lower() in AROUND_TAGS:
        place = INSIDE
    elif tag == "form" and place == INSIDE:
        return _Element(tag, number, BESIDE, True, False)
    elif tag == "form" or place != INSIDE and (tag == "header" or any("header" in words for words in names)):
        # Such a form may hold the whole page. The head of an article is part of it.
        place = BESIDE
    elif any(words & AROUND_WORDS for words in names):
        place = INSIDE
    return _Element(tag, number, place, False, False)


def _closed(open_: list[_Element], tag: str, block: bool) -> int | None:
    """The place of the element that an end tag closes; none where it has no beginning within reach."""
    for at in range(len(open_) - 1, -1, -1):
        if open_[at].tag == tag:
            return at
        # An inline end tag closes no block, and nothing inside a cell or table closes what is around it.
        if open_[at].tag in BLOCK_TAGS and (not block or open_[at].tag == "table" or open_[at].tag in TABLE_TAGS and tag not in TABLE_TAGS):
            return None
    return None


def blocks_of(page: str | None) -> list[Block]:
    """The blocks of text of a page, in order.

    Character references are decoded, and each run of white space is one space. Broken
    markup is read as a browser does in the common cases: elements that are never closed,
    end tags without a beginning, paragraphs that end where the next block begins.
    """
    found: list[Block] = []
    open_: list[_Element] = []
    pieces: list[str] = []
    linked = links = number = 0

    def finish() -> None:
        nonlocal linked
        if not pieces:
            return
        text = " ".join("".join(pieces).split())
        if text:
            own = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].tag in BLOCK_TAGS), -1)
            place = open_[-1].place if open_ else UNKNOWN
            around = tuple(e.number for e in reversed(open_[max(0, own - 3) : max(0, own)]) if e.tag in BLOCK_TAGS)
            found.append(Block(text, min(1.0, linked / len(text)), open_[own].tag if own >= 0 else "", place, around))
        pieces.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in open_[at:])
        del open_[at:]

    for kind, value, attributes in tokens(page or ""):
        if kind == "text":
            if not (open_ and open_[-1].unread):
                text = html.unescape(value) if "&" in value else value
                pieces.append(text)
                linked += len(text) if links else 0
            continue
        if value == "br":
            pieces.append(" ")
            continue
        block = value in BLOCK_TAGS
        if kind == "close":
            if block:
                finish()
            ends = _closed(open_, value, block)
            if ends is not None:
                close(ends)
            continue
        if block:
            finish()
            for at in range(len(open_) - 1, -1, -1):
                if value in ENDED_BY.get(open_[at].tag, ()):
                    close(at)
                elif open_[at].tag in BLOCK_TAGS:
                    break
        if value not in VOID_TAGS and not attributes.endswith("/") and len(open_) < DEEPEST:
            number += 1
            links += value == "a"
            open_.append(_opened(value, attributes, number, open_[-1] if open_ else None))
    finish()
    return found
