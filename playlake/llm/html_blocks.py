"""Parse HTML into blocks of visible text, each with the tag path of its enclosing elements."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tag names, grouped by their content model and layout in the HTML standard.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table td th tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ANCHORED_TAGS = set("h1 h2 h3 h4 h5 h6 section".split())

# Class, id or role keywords that indicate an ad. Matching elements get their own path, even inline.
AD_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts anuncio anzeige promo publicidad
    publicite sponsor sponsored werbung""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagPath(NamedTuple):
    """A block element nested under the path at index `parent`.

    `names` holds the tokens from its class, id and role. `headed` is true if the element contains
    an `h1`, which distinguishes it from otherwise identical siblings.
    """

    parent: int
    tag: str
    classes: str = ""
    names: frozenset[str] = frozenset()
    headed: bool = False


class Block(NamedTuple):
    """Decoded text with its path index, line number, visible length and link text length."""

    path: int
    line: int
    text: str
    length: int
    linked: int


class _Element(NamedTuple):
    tag: str
    holder: int
    unseen: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's distinct paths (root first, parents before children) and its ordered blocks.

    Tolerates unclosed and misnested tags. A block ends at any block element, `br` or `hr`.
    """
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in ("br", "hr"):
            parser.end_block()
        elif closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END:
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
        elif tag and tag not in _VOID_TAGS:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    paths, path_ids = {}, []
    for element in parser.elements:
        path = element._replace(parent=path_ids[element.parent] if path_ids else 0)
        path_ids.append(paths.setdefault(path, len(paths)))
    return list(paths), [
        Block(path_ids[container], *content) for container, *content in parser.blocks
    ]


class _PageParser:
    """Parser state for one page: block `elements` and the text `blocks` that reference them."""

    def __init__(self):
        self.elements = [TagPath(0, "", headed=True)]
        self.blocks: list[tuple] = []
        self._stack = [_Element("", 0, False)]
        self._block_tags = [""]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = self._line = 0

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].unseen:
            self._pieces.append(_decode_entities(raw))
            if self._open["a"]:
                self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        self._end_path()
        self._line += 1

    def _end_path(self) -> None:
        text = "".join(self._pieces)
        container = self._stack[-1].holder
        if length := len(" ".join(text.split())):
            self.blocks.append(
                (container, self._line, text, length, min(self._linked, length))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            return
        classes, name_tokens, hidden = _parse_attributes(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._block_tags[-1] == "p" or self._block_tags[
                -1
            ] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(self._block_tags[-1])
            self._block_tags.append(tag)
        elif tag == "a":
            self.close("a")
        _, container, parent_hidden = self._stack[-1]
        ancestor = container
        while tag == "h1" and not self.elements[ancestor].headed:
            self.elements[ancestor] = self.elements[ancestor]._replace(headed=True)
            ancestor = self.elements[ancestor].parent
        if tag in _BLOCK_TAGS or (
            name_tokens & AD_KEYWORDS and tag not in ("html", "body")
        ):
            self._end_path()
            self.elements.append(TagPath(container, tag, classes, name_tokens))
            container = len(self.elements) - 1
        hidden = hidden and tag not in ("html", "body")
        self._stack.append(
            _Element(
                tag, container, parent_hidden or hidden or tag in _NON_CONTENT_TAGS
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag`. An inline end tag closes a block only if it is hidden."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            top = self._stack[-1]
            if top.tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and not top.unseen:
                    return
                self._block_tags.pop()
            if top.holder != self._stack[-2].holder:
                self._end_path()
            self._open[self._stack.pop().tag] -= 1
            if top.tag == tag:
                return


def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's classes, its class/id/role tokens, and whether its attributes hide it."""
    if not attributes:
        return "", frozenset(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore anchor ids generated from titles (e.g. "related-work"); they do not describe layout.
    if tag in _ANCHORED_TAGS and (
        tag != "section" or not values.get("id", "").isalpha()
    ):
        values.pop("id", None)
    name_text = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    name_tokens = frozenset(map(str.lower, _NAME_WORD.findall(name_text)))
    return values.get("class", ""), name_tokens, bool(hidden)


def _decode_entities(raw: str) -> str:
    """Decode character references, replacing those that could exceed Python's int digit limit."""
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw)) if "&" in raw else raw
