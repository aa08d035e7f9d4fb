"""Column expressions for encoding and decoding tree node paths.

A path identifies a node by the edges from the root, whose own path is empty. Each edge appends one
segment: ``/=word`` for a literal, ``/<*>`` for a variable or ``/$`` for the end of the line.
Merged trees also have ``/(this|that)`` for a choice between literals.
A slash never occurs inside a segment, so paths can be truncated and split as plain strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

ROOT = ""
LITERAL = "/="
VARIABLE = "/<*>"
END = "/$"
CHOICE = "/("

# Display tokens for variable and end-of-line segments.
VARIABLE_TOKEN = "VAR"
END_TOKEN = "*"

# Percent-encoding that keeps a token from being split across segments, applied in this order.
ESCAPES = (("%", "%25"), ("/", "%2F"))

_BAR, _ESCAPED_BAR = "|", "%7C"


def escape(token: Column) -> Column:
    """Escape a token for use in a path."""
    for raw, escaped in ESCAPES:
        token = replace(token, lit(raw), lit(escaped))
    return token


def unescape(text: Column) -> Column:
    """Decode text that was encoded by ``escape``."""
    for raw, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text


def vote_segment(tokens: Column, depth: Column) -> Column:
    """Return the segment a line votes for at ``depth``: its next token, or ``END`` if it has none.

    Returns null for a line that ended one level higher and was merged into a variable there.
    """
    literal = concat(lit(LITERAL), escape(get(tokens, depth)))
    return coalesce(literal, when(size(tokens) == depth, END))


def accepted_vote_segments(segment: Column) -> Column:
    """Return the votes a segment accepts: the literals of a choice, or else the segment itself."""
    alternatives = split(
        substring(segment, len(CHOICE) + 1, length(segment) - len(CHOICE) - 1), r"\|"
    )
    literals = transform(
        alternatives,
        lambda token: concat(
            lit(LITERAL), replace(token, lit(_ESCAPED_BAR), lit(_BAR))
        ),
    )
    return when(segment.startswith(CHOICE), literals).otherwise(array(segment))


def choice_segment(literals: Column) -> Column:
    """Build a choice segment that accepts any of the given literal segments."""
    tokens = transform(literals, lambda literal: substr(literal, lit(len(LITERAL) + 1)))
    alternatives = transform(
        tokens, lambda token: replace(token, lit(_BAR), lit(_ESCAPED_BAR))
    )
    return concat(lit(CHOICE), array_join(sort_array(alternatives), _BAR), lit(")"))


def segment_token(segment: Column) -> Column:
    """Return the display token of a segment, or an empty string for the root."""
    return (
        when(segment == VARIABLE, VARIABLE_TOKEN)
        .when(segment == END, END_TOKEN)
        .otherwise(unescape(substr(segment, lit(len(LITERAL) + 1))))
    )


def segment_kind(segment: Column) -> Column:
    """Classify a segment as ``root``, ``variable``, ``end`` or ``literal``."""
    return (
        when(segment == ROOT, "root")
        .when(segment == VARIABLE, "variable")
        .when(segment == END, "end")
        .otherwise("literal")
    )


def segments(path: Column) -> Column:
    """Split a path into its segments, ordered from the root down."""
    return regexp_extract_all(path, lit("/[^/]*"), 0)


def last_segment(path: Column) -> Column:
    """Return the last segment of a path, or an empty string for the root."""
    segment = concat(lit("/"), substring_index(path, "/", -1))
    return when(path == ROOT, ROOT).otherwise(segment)


def ancestor_path(path: Column, depth: Column) -> Column:
    """Return the path of the node's ancestor at ``depth``."""
    return call_function("substring_index", path, lit("/"), depth + 1)


def sort_key(path: Column) -> Column:
    """Build a pre-order sort key. Siblings sort with ``END`` first, then by token byte order."""
    return transform(split(path, "/"), unescape)


def extract_variable_values(path: Column, tokens: Column) -> Column:
    """Extract a line's tokens at the variable positions of its path, in order."""
    path_parts = split(substr(path, lit(2)), "/")
    values = zip_with(
        path_parts, tokens, lambda part, token: when(part == VARIABLE[1:], token)
    )
    return array_compact(values)


def readable_pattern(path: Column) -> Column:
    """Format a path as space-separated tokens and ``<*>``, without the end-of-line marker."""
    space_separated = regexp_replace(replace(path, lit(END), lit("")), "/=?", " ")
    return unescape(substr(space_separated, lit(2)))
