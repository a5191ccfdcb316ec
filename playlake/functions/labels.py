"""Normalize, encode and decode labels (tags, platforms, genres) and label arrays."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    replace,
    rlike,
    sort_array,
    substring,
    transform,
    translate,
    unhex,
    when,
)

# Punctuation removed during label normalization. Slashes are replaced with spaces instead.
DELETED_PUNCTUATION = "()',<>:[]"

# Represents a null list in sheets and flat exports.
NULL_LIST_LITERAL = "None"

# List literals look like ['Solo', "Catch 'n' Keep"]. The quantifiers are possessive, so a list of
# any length is matched without backtracking or recursion.
_ESCAPE = r"""\\(?:[\\'"nrt]|x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"""
_QUOTED = rf"""(?:'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+")"""
_WHITESPACE = r"\p{IsWhite_Space}*+"
_LIST_LITERAL = rf"^{_WHITESPACE}\[{_WHITESPACE}(?:{_QUOTED}{_WHITESPACE}(?:,{_WHITESPACE}{_QUOTED}{_WHITESPACE})*+)?+\]{_WHITESPACE}\z"
_SURROGATE_PAIR = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_STRING_SEGMENT = rf"[^\\]++|{_SURROGATE_PAIR}|{_ESCAPE}"

# Characters escaped by `encode_list`. The backslash must come first to avoid double escaping.
_ESCAPE_SEQUENCES = {
    "\\": r"\\",
    "'": r"\'",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\0": r"\x00",
}


def normalize_label(label: Column) -> Column:
    """Lowercase a label and remove its punctuation, without trimming. Idempotent."""
    lowercased = lower(label)
    punctuation = "/" + DELETED_PUNCTUATION
    # Few labels contain punctuation, and checking is much cheaper than translating each character.
    has_punctuation = rlike(label, lit(f"[{re.escape(punctuation)}]"))
    return when(has_punctuation, translate(lowercased, punctuation, " ")).otherwise(
        lowercased
    )


def normalize_labels(labels: Column | str) -> Column:
    """Normalize, deduplicate and sort labels. Null input yields an empty array."""
    return sort_array(array_distinct(transform(or_empty(labels), normalize_label)))


def or_empty(labels: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(labels, array())


def concat_labels(*arrays: Column | str) -> Column:
    """Concatenate label arrays, treating null arrays as empty."""
    return concat(*map(or_empty, arrays))


def prefix_labels(prefix: str, labels: Column | str) -> Column:
    """Prefix labels to form feature names like 'tags_co-op'. Null input yields an empty array."""
    return transform(or_empty(labels), lambda label: concat(lit(f"{prefix}_"), label))


def list_state(text: Column) -> Column:
    """Classify text as 'list', 'none' or 'malformed'. Null input yields null."""
    return (
        when(text.rlike(_LIST_LITERAL), "list")
        .when(text == NULL_LIST_LITERAL, "none")
        .when(text.isNotNull(), "malformed")
    )


def decode_list(text: Column) -> Column:
    """Parse a list literal into a string array. Return null unless the entire text is valid."""
    quoted = regexp_extract_all(text, lit(_QUOTED), 0)
    return when(text.rlike(_LIST_LITERAL), transform(quoted, _unquote))


def encode_list(labels: Column) -> Column:
    """Serialize an array as a single-line list literal that round-trips through `decode_list`."""
    items = array_join(transform(labels, _quote), ", ")
    return coalesce(concat(lit("["), items, lit("]")), lit(NULL_LIST_LITERAL))


def _quote(label: Column) -> Column:
    for character, escape in _ESCAPE_SEQUENCES.items():
        label = replace(label, lit(character), lit(escape))
    return concat(lit("'"), label, lit("'"))


def _unquote(quoted: Column) -> Column:
    inner = substring(quoted, 2, length(quoted) - 2)
    segments = transform(regexp_extract_all(inner, lit(_STRING_SEGMENT), 0), _unescape)
    return when(quoted.contains("\\"), array_join(segments, "")).otherwise(inner)


def _unescape(piece: Column) -> Column:
    """Decode one escape sequence or surrogate pair, leaving plain text unchanged."""
    hex_digits = translate(piece, "\\xuU", "")
    # The decoder strips one leading byte order mark, so prepend one to preserve the actual value.
    code_point = unhex(concat(lit("0000feff"), lpad(hex_digits, 8, "0")))
    return (
        when(~piece.startswith("\\"), piece)
        .when(length(piece) == 2, translate(substring(piece, 2, 1), "nrt", "\n\r\t"))
        .when(piece.rlike(_SURROGATE_PAIR), decode(unhex(hex_digits), "UTF-16BE"))
        .otherwise(decode(code_point, "UTF-32"))
    )
