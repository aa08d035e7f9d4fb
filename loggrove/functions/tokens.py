"""Tokenization and text normalization for log messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, regexp_replace

# Default characters to delete from a message, and default token delimiters.
ASCII_WHITESPACE = " \t\n\v\f\r"
DELETED_CHARACTERS = '{}"'
DELIMITERS = ":,/#*" + ASCII_WHITESPACE

ISO_TIMESTAMP = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.,][0-9]+)?Z?"
)

# Field names and log levels that logging frameworks add to a message.
FRAMEWORK_WORDS = ("level", "msg", "trace", "debug", "info", "warn", "warning", "error")

# Common keywords that indicate an error.
ERROR_WORDS_PATTERN = r"(?i)\b(error|fatal|panic|exception|unhandled|failed|cannot)\b"

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"


def character_class(characters: str, negated: bool = False) -> str:
    """Build a regex character class for ``characters``, or for their complement if ``negated``."""
    escaped_chars = (
        "".join(f"\\x{{{ord(character):x}}}" for character in characters) or r"\P{all}"
    )
    return f"[^{escaped_chars}]" if negated else f"[{escaped_chars}]"


@dataclass(frozen=True)
class Tokenizer:
    """Splits log messages into tokens.

    Attributes:
        deleted: Characters removed before splitting, so the text on either side is concatenated.
        delimiters: Token separators. Consecutive delimiters count as one.
        prefix_pattern: A regular expression, such as ``ISO_TIMESTAMP``, whose match is stripped
            once from the start of a message, along with any spaces after it.
    """

    deleted: str = DELETED_CHARACTERS
    delimiters: str = DELIMITERS
    prefix_pattern: str | None = None

    def __post_init__(self) -> None:
        if not self.delimiters:
            raise ValueError("A tokenizer needs at least one delimiter")

    @property
    def delimiter_class(self) -> str:
        """The regex character class that matches one delimiter."""
        return character_class(self.delimiters)

    @property
    def token_class(self) -> str:
        """The regex character class that matches one non-delimiter character."""
        return character_class(self.delimiters, negated=True)

    def strip(self, message_col: str = "message") -> Column:
        """Remove the prefix and the ``deleted`` characters from ``message_col``."""
        text = col(message_col)
        if self.prefix_pattern:
            text = regexp_replace(text, rf"\A(?:{self.prefix_pattern}) *", "")
        if self.deleted:
            text = regexp_replace(text, f"{character_class(self.deleted)}+", "")
        return text

    def tokens(self, message_col: str = "message") -> Column:
        """Split ``message_col`` into an array of tokens.

        A leading delimiter yields a leading empty token, which distinguishes ``/var`` from ``var``.
        An empty string yields one empty token, and a string of only delimiters yields no tokens.
        """
        leading_empty = rf"\A(?!{self.delimiter_class}++\z)"
        pattern = f"({self.token_class}+|{leading_empty}){self.delimiter_class}*"
        return regexp_extract_all(self.strip(message_col), lit(pattern), 1)

    def tokens_like(self, pattern: str, message_col: str = "message") -> Column:
        """Extract the tokens that fully match ``pattern``, which must not match a delimiter."""
        whole_token_pattern = (
            f"(?<!{self.token_class})(?:{pattern})(?!{self.token_class})"
        )
        return regexp_extract_all(self.strip(message_col), lit(whole_token_pattern), 0)


def extract_static_words(message: Column) -> Column:
    """Extract the lowercase words that make up the static text of a log message.

    Excludes ``FRAMEWORK_WORDS`` and anything with a digit or an embedded dot, hyphen,
    underscore or slash, such as a hostname, an ID or a path.
    """
    word_pattern = rf"{_ALPHANUMERIC}++(?:[._/-]{_ALPHANUMERIC}++)*+"
    words = regexp_extract_all(lower(message), lit(word_pattern), 0)
    return F.filter(
        words, lambda word: ~word.rlike("[0-9._/-]") & ~word.isin(*FRAMEWORK_WORDS)
    )


def extract_normalized_terms(message: Column) -> Column:
    """Extract lowercase terms, masking IDs and zeroing all but the first digit of each number.

    This keeps the vocabulary small while distinguishing status 503 from 200, and 4000 ms from 40 ms.
    """
    masked = regexp_replace(
        lower(message), r"\b(?:[a-z]++[0-9]|[0-9]++[a-z])\w*+", "id"
    )
    normalized = regexp_replace(masked, "(?<=[0-9])[0-9]", "0")
    return regexp_extract_all(normalized, lit(f"{_ALPHANUMERIC}+"), 0)
