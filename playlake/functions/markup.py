"""Extract text from selected elements of possibly malformed HTML.

Spark's XPath functions accept only XML, so this is one of the few steps that run in Python.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# A tag name and the exact value of the class attribute.
Selector = tuple[str, str]

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = (
    "blockquote div dl form h1 h2 h3 h4 h5 h6 hr ol p pre section table ul".split()
)
_INLINE_TAGS = "a b em font i label small span strong u".split()
# Maps a start tag to the open element it implicitly closes and the tags that bound that search.
_IMPLIED_END_TAGS = {
    "a": ("a", ("table",)),
    "li": ("li", ("ol", "ul")),
    "td": ("td", ("table",)),
    "tr": ("tr", ("table",)),
    **dict.fromkeys(_BLOCK_TAGS, ("p", ("button", "table"))),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_RAW_TEXT_ELEMENT = "|".join(
    rf"{tag}(?=[\s/>]){_ATTRIBUTES}.*?(?:</{tag}\b[^>]*>|\Z)"
    for tag in ("script", "style", "textarea", "title")
)
_MARKUP = re.compile(
    rf"(<(?:{_COMMENT}|{_RAW_TEXT_ELEMENT}|/?[a-z][^\s/>]*+{_ATTRIBUTES}>?|[!?/][^>]*>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(
    rf"<(?!{_RAW_TEXT_ELEMENT})(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})", _MARKUP.flags
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def extract_element_texts(
    page: Column | str, selectors: Mapping[str, Selector]
) -> Column:
    """Return a struct with one field per selector, holding its matches' direct text nodes.

    Text nodes are in document order, with entities decoded. Child elements and comments split the
    surrounding text and contribute none of their own. Tags in comments and scripts are ignored.
    """
    names = list(selectors)
    selector_list = list(selectors.values())

    @arrow_udf(
        StructType([StructField(name, ArrayType(StringType())) for name in names])
    )
    def parse_pages(pages: pa.Array) -> pa.Array:
        texts = iter_direct_texts((html.as_py() or "" for html in pages), selector_list)
        return pa.array(
            list(texts), pa.struct([(name, pa.list_(pa.string())) for name in names])
        )

    return parse_pages(page)


def iter_direct_texts(
    pages: Iterable[str], selectors: Sequence[Selector]
) -> Iterator[tuple]:
    """Yield a tuple for each page, with one list of direct text nodes per selector."""
    # Cache parsed tags, since pages from the same site repeat a small set of them.
    parse_cached = lru_cache(maxsize=4096)(_parse_markup)
    for html in pages:
        matches = {selector: [] for selector in selectors}
        # Parallel stacks of open elements and their text buffers (None if no selector matches).
        open_tags, buffers = [""], [None]
        parts = _MARKUP.split(html)
        for markup, text in zip(parts[1::2], parts[2::2]):
            is_end_tag, tag_to_close, boundary_tags, opened_element = parse_cached(
                markup
            )
            depth = len(open_tags) - 1 if tag_to_close in open_tags else 0
            while (
                depth
                and open_tags[depth] != tag_to_close
                and open_tags[depth] not in boundary_tags
            ):
                depth -= 1
            if open_tags[depth] == tag_to_close:
                del open_tags[depth:], buffers[depth:]
            elif is_end_tag and buffers[-1]:
                # An unmatched end tag does not split the surrounding text.
                text = buffers[-1].pop() + text
            if opened_element:
                open_tags.append(opened_element[0])
                buffers.append(matches.get(opened_element))
            if buffers[-1] is not None:
                buffers[-1].append(text)
        yield tuple(
            [unescape(text) for text in matches[selector] if text]
            for selector in selectors
        )


def _parse_markup(
    markup: str,
) -> tuple[bool, str | None, Sequence[str], Selector | None]:
    """Parse a markup token into (is_end_tag, tag_to_close, boundary_tags, opened_element)."""
    if not (tag := _TAG.match(markup)):
        return False, None, (), None
    name = tag[2].lower()
    if tag[1]:
        return True, name, _BLOCK_TAGS if name in _INLINE_TAGS else (), None
    classes = (
        a or b or c
        for key, a, b, c in _ATTRIBUTE.findall(tag[3])
        if key.lower() == "class"
    )
    opened_element = None if name in _VOID_TAGS else (name, unescape(next(classes, "")))
    return False, *_IMPLIED_END_TAGS.get(name, (None, ())), opened_element
