"""Parse HTML into text blocks, each linked to its block-level ancestors.

The parser tolerates malformed markup, as browsers do, and runs in linear time on any input. Inline tags are stripped.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements whose content is not rendered as text. The content of raw tags is not parsed as markup either.
_RAW_TAGS = "script|style|title|textarea|iframe|noscript|noframes"
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_RAW_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    """A block-level element. `names` holds the tokens from its class, id and role attributes."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"


@dataclass
class Block:
    """A block of whitespace-normalized text. `link_share` is the fraction that is link text (link density)."""

    element: Element
    text: str
    link_share: float


class Page:
    """A parsed page, with `elements` ordered parents first and non-empty `blocks` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", frozenset(), None)]
        self.blocks: list[Block] = []
        self._element = self.elements[0]
        self._open_tags = Counter()
        self._parts = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False
        # The hidden element being skipped, and the open tag counts for its subtree, including itself.
        self._hidden_tag = None
        self._hidden_open = Counter()

        tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(tokens[0])
        for closing_slash, tag, raw_attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag and closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            if text and not self._hidden_tag:
                self._add_text(text)
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)}
            if raw_attributes
            else {}
        )
        is_hidden = attributes and (
            "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if self._hidden_tag:
            self._hidden_open[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            raw_names = (
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            names = frozenset(
                ["hidden"]
                if is_hidden
                else map(str.lower, _NAME_PART.findall(raw_names))
            )
            self._element = Element(tag, names, self._element)
            self._open_tags[tag] += 1
            self.elements.append(self._element)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif (
            (is_hidden or tag in _HIDDEN_TAGS)
            and tag not in {*_VOID_TAGS, "html", "body"}
            and raw_attributes[-1:] != "/"
        ):
            self._hidden_tag, self._hidden_open = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def _end(self, tag: str) -> None:
        if self._hidden_tag:
            self._end_while_hidden(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            target_depth = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > target_depth:
                self._leave()

    def _end_while_hidden(self, tag: str) -> None:
        """Stop skipping content at the hidden element's end tag or, if it is unclosed, at the enclosing block's."""
        if self._hidden_open[tag]:
            self._hidden_open[tag] -= 1
            if not self._hidden_open[self._hidden_tag]:
                self._hidden_tag = None
        elif self._open_tags[tag]:
            self._hidden_tag = None
            self._end(tag)

    def _leave(self) -> None:
        self._open_tags[self._element.tag] -= 1
        self._element = self._element.parent

    def _add_text(self, raw_text: str) -> None:
        # Truncate numeric references: Python rejects thousands of digits, and eight already exceed the Unicode range.
        text = unescape(
            re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text)
            if "&#" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if not text.isspace():
            self._after_break = False
            self._link_length += self._in_link and len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._element, text, min(self._link_length / len(text), 1.0))
                )
            self._parts, self._link_length, self._after_break = [], 0, False
