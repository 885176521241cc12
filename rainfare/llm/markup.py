"""A lenient, linear-time HTML parser that produces block elements, their text and a token sequence.

A token represents a start tag, an end tag or a text block. Each is hashed with its *role*: the path
of tags and labels from the root. The same tag or text therefore yields a different token in a
different part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
# Page chrome: boilerplate elements around the main content.
_CHROME_TAGS = frozenset("aside dialog fieldset footer form header menu nav".split())
# Non-semantic elements, distinguished only by their position among siblings.
_PLAIN_TAGS = frozenset("center div table td th tr".split())
_BLOCK_TAGS = PROSE_TAGS | _CHROME_TAGS | _PLAIN_TAGS
_BLOCK_TAGS |= frozenset("article details main section tbody tfoot thead".split())
# Elements whose content, up to the end tag, is never treated as visible text.
_HIDDEN_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
_HIDDEN_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I) for tag in _HIDDEN_TAGS
}
_RAW_TEXT_TAGS = ("script", "style", "textarea")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}} | dict.fromkeys(
    HEADINGS, HEADINGS
)
# Keywords in a class, id or ARIA role that identify ads, followed by those that identify other
# page chrome.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_CHROME_WORDS = frozenset("""
    alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup recommended related replies
    reply search share sharing sidebar signup social subscribe toolbar widget
    """.split())
# Inline elements that may wrap an ad or hidden text.
_WRAPPER_TAGS = frozenset("a b em font i ins label small span strong sup".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_DESCRIPTIVE_ATTRIBUTE = re.compile(r"class|hidden|id|role|style", re.I)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)
_OVERLONG_NUMBER = re.compile(r"&#0*+[0-9]{8,}+;?")
_PADDED_NUMBER = re.compile(r"(?<=&#0)0++")


def hash_token(text: str, role: int) -> int:
    """Return a hash that fits a signed 64-bit column, reserving the low bit for the token type."""
    return xxh3_64_intdigest(text.encode(), role) >> 2 << 1


def is_text_token(token: int) -> bool:
    """Return whether the token represents a text block rather than a tag."""
    return bool(token & 1)


@dataclass(slots=True)
class Element:
    """A block element. Its descendants follow it in ``Page.elements``, up to index ``stop``."""

    tag: str
    label: str
    role: int
    parent: int
    is_chrome: bool
    stop: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``linked`` is the number of characters inside links."""

    element: int
    text: str
    linked: int
    token: int

    @property
    def prose(self) -> int:
        return max(len(self.text) - self.linked, 0)


class Page:
    """A parsed page with its ``elements``, ``blocks`` and ``tokens`` in document order.

    Element 0 is the root. Missing end tags are inferred and unmatched ones are ignored. A single
    ``<br>`` is whitespace, and two in a row end a block. An inline element that is hidden or marked
    as an ad is an *insert*: its text is skipped up to its end tag or the end of the block.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", 0, 0, False)]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._open = [0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._insert_tag, self._insert_depth = "", 0

        pos, unclosed_tags = 0, set()
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _HIDDEN_END_TAG_PATTERNS:
                self._start(tag, attributes)
            elif tag not in unclosed_tags and not _is_self_closing(attributes):
                if end_match := _HIDDEN_END_TAG_PATTERNS[tag].search(html, pos):
                    pos = end_match.end()
                elif tag in _RAW_TEXT_TAGS:
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self.elements[0].stop = len(self.elements)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := self.elements[self._open[-1]].tag
            ) == "p" or innermost in to_close:
                self._close()
            self._open_element(tag, attributes)
        elif self._insert_depth:
            self._insert_depth += tag == self._insert_tag
        elif tag in _WRAPPER_TAGS and _opens_insert(attributes):
            self._insert_tag, self._insert_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            innermost = self.elements[self._open[-1]].tag
            tag = innermost if tag in HEADINGS and innermost in HEADINGS else tag
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif self._insert_depth:
            self._insert_depth -= tag == self._insert_tag
        elif tag == "a":
            self._in_link = False

    def _open_element(self, tag: str, attributes: str) -> None:
        label, is_chrome, _ = (
            _classify_attributes(attributes) if attributes else ("", False, False)
        )
        parent, name = self._open[-1], f"{tag}.{label}"
        if tag in _PLAIN_TAGS and not label:
            self._siblings[parent, tag] += 1
            name += str(self._siblings[parent, tag])
        role = hash_token(name, self.elements[parent].role)
        self._open.append(len(self.elements))
        self._open_tags[tag] += 1
        self.elements.append(
            Element(tag, label, role, parent, is_chrome or tag in _CHROME_TAGS)
        )
        self.tokens.append(role)

    def _close(self) -> str:
        element = self.elements[self._open.pop()]
        element.stop, self._in_link = len(self.elements), False
        self._open_tags[element.tag] -= 1
        self.tokens.append(hash_token("/", element.role))
        return element.tag

    def _add_text(self, raw: str) -> None:
        if self._insert_depth:
            return
        if "&#" in raw:
            # Numeric character references with thousands of digits exceed Python's int() limit.
            raw = _PADDED_NUMBER.sub("", _OVERLONG_NUMBER.sub("\ufffd", raw))
        self._parts.append(text := unescape(raw))
        self._linked += len(text) * self._in_link
        self._after_break = self._after_break and not text.strip()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            token = hash_token(text, self.elements[self._open[-1]].role) | 1
            self.blocks.append(Block(self._open[-1], text, self._linked, token))
            self.tokens.append(token)
        self._parts, self._linked, self._after_break, self._insert_depth = (
            [],
            0,
            False,
            0,
        )


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash outside an unquoted value such as href=/."""
    if not attributes.endswith("/"):
        return False
    last_attribute = attributes.rsplit(None, 1)[-1]
    return "=" not in last_attribute or last_attribute[-2] in "\"'"


def _opens_insert(attributes: str) -> bool:
    is_candidate = _DESCRIPTIVE_ATTRIBUTE.search(attributes) and not _is_self_closing(
        attributes
    )
    return bool(is_candidate) and _classify_attributes(attributes)[2]


def _classify_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the label (first class, id or role, without digits), is_chrome and is_insert."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = [[word.lower() for word in _LABEL_WORD.findall(name)] for name in names]
    is_insert = (
        any(word in _ADVERT_WORDS for name in words for word in name)
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(values.get("style", "")))
    )
    is_chrome = is_insert or any(
        word in _CHROME_WORDS for name in words for word in name
    )
    return "-".join(words[0]) if words else "", is_chrome, is_insert
