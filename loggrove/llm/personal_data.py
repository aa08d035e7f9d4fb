"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers.

The detectors first run on the raw text. A chain of normalizers then reverses common obfuscations:
homoglyphs, invisible characters, ``[at]`` and ``dot``, and spelled-out digits. Each normalizer
records its edits, so matches in the normalized text map back to exact source offsets and redaction
leaves all other text unchanged.

    write to jаne (at) example dot org     ->   write to [EMAIL]
"""

from __future__ import annotations

import bisect
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

PII_TYPES = ("email", "ip", "card", "phone")

Edit = tuple[int, int, str]
"""A text edit as ``(start, end, replacement)``."""

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Maps Cyrillic and Greek letters and ideographic full stops to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "аеіјкмнорстухѕԁАВЕІЈКМНОРСТХЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。｡",
        "aeijkmhopctyxsdABEIJKMHOPCTXS" "aikvopuABEZHIKMNOPTYX" "..",
        strict=True,
    )
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_WORD_MAPS = [dict(zip(names.split(), string.digits)) for names in _DIGIT_NAMES]
_DIGIT_WORD = rf"\b(?:{'|'.join(' '.join(_DIGIT_NAMES).split())})\b"
_DIGIT_SEPARATOR = r"[ ().-]{1,3}"
_DIGIT = f"(?:{_DIGIT_WORD}|[0-9]+)"
_NUMBER = re.compile(
    rf"(?<![a-z])(plus |\+ ?|)({_DIGIT}(?:{_DIGIT_SEPARATOR}{_DIGIT})*+)"
)
_UNBROKEN_CARD_OR_IP = re.compile(
    r"[0-9](?<![0-9]{2})(?:[0-9]{15,18}|[0-9]{0,2}(?:\.[0-9]{1,3}){3})\b"
)
_SPACED_WORD = re.compile(r"[ -]*([^\W\d]+)[ -]*")

_NON_LATIN_CHAR = "[^\\x00-\\x7fÀ-ɏ]"
_DOT_WORD = "dot|punkt|punto"
_OBFUSCATED_DOT = rf" ?[\[({{<] ?(?:{_DOT_WORD}|point|\.) ?[\])}}>] ?|(?<=\w)[ _](?:{_DOT_WORD})[ _](?=\w)"
_TOP_LEVEL_DOMAIN = r"(?:com|org|net|edu|gov|info|biz|example|[a-z]{2})\b"
_OBFUSCATED_AT = re.compile(
    r" ?[\[({<] ?(?:at|@|arroba|arobase) ?[\])}>] ?"
    r"|(?<=\w)(?:[ _]at[ _]| @ ?|@ )(?!(?:www|the|an?)\b)"
    rf"(?=((?:[a-z0-9-]++(?:\.|{_OBFUSCATED_DOT}))+{_TOP_LEVEL_DOMAIN}))",
    re.I,
)
# Signals for an email address: preceding keywords, or a username made of two names and a number.
_EMAIL_CONTEXT = re.compile(
    r"\b(?:e?mail|contact|reach|write to|send (?:it )?to)\b", re.I
)
_EMAIL_CONTEXT_CHARS = 24
_NUMBERED_USERNAME = re.compile(r"[a-z][._+][a-z]{3,}+[0-9]++$", re.I)

# Any text with plain or obfuscated PII matches this pattern, so all other texts can be skipped.
_PII_PREFILTER = (
    rf"[0-9@\[({{<]|{_NON_LATIN_CHAR}|[a-z-]\.[a-z-]|[ _](?:{_DOT_WORD})[ _]"
    rf"|{_DIGIT_WORD}{_DIGIT_SEPARATOR}{_DIGIT_WORD}"
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_disguised": pa.bool_(),
    }
)


def detect_pii_spans(text: Column | str) -> Column:
    """Return all PII spans in a text, sorted by kind (in ``PII_TYPES`` order) and then by start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and
    ``is_disguised``, which is true if it was found only after normalization. Spans of different
    kinds may overlap, and an obfuscated span may extend a plain one. A null or empty text has no
    spans. Runs in time linear in the text length and does not depend on any other column or row.
    """

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, is_disguised: boolean>>"
    )
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        pii_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER, ignore_case=True
        ).to_pylist()
        spans = [
            find_spans(text.as_py()) if matched else []
            for text, matched in zip(texts, pii_mask)
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return detect_spans_udf(text)


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Nulls are preserved.
    """

    def redact(text: str) -> str:
        parts, position = [], 0
        for kind, start, end, _ in sorted(find_spans(text), key=lambda span: span[1]):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        pii_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER, ignore_case=True
        ).fill_null(False)
        redacted = [redact(text.as_py()) for text in texts.filter(pii_mask)]
        return pc.replace_with_mask(texts, pii_mask, pa.array(redacted, texts.type))

    return redact_udf(text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    return (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", detect_pii_spans("text").alias("found"))
        .withColumn("plain", F.filter("found", lambda span: ~span["is_disguised"]))
        .select(
            "doc_id",
            *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
            sha2(format_spans(col("plain")), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
            (size("found") - size("plain")).cast("long").alias("n_disguised"),
        )
    )


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, is_disguised)`` for each PII match in a single text."""
    plain_spans = sorted(match_plain_pii(text))
    spans = [(*span, False) for span in plain_spans]

    normalized, rewrites = text, []
    for normalizer in (
        _normalize_homoglyphs,
        _restore_at_signs,
        _restore_dots,
        _restore_digits,
        _split_adjacent_numbers,
    ):
        if edits := list(normalizer(normalized)):
            rewrites.append(_EditedText(normalized, edits))
            normalized = rewrites[-1].text

    for kind, start, end in match_plain_pii(normalized) if rewrites else ():
        for rewrite in reversed(rewrites):
            start = rewrite.source_of(start)[0]
            end = rewrite.source_of(end - 1)[1]
        idx = bisect.bisect_left(plain_spans, (kind, start + 1))
        is_covered = (
            idx and plain_spans[idx - 1][0] == kind and plain_spans[idx - 1][2] >= end
        )
        if not is_covered:
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), *span[1:]))


def match_plain_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, dropping any that are invalid."""
    # Scan backwards from each @, since trying every start position in a long word is quadratic.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()

    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()

    for match in _CARD.finditer(text):
        digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield "card", *match.span()

    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


class _EditedText:
    """An edited text with a mapping from its character offsets back to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        parts, new_end, old_end = [], 0, 0
        self._edits = [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            parts += [source[old_end:start], replacement]
            new_start = new_end + start - old_end
            new_end = new_start + len(replacement)
            old_end = end
            self._edits.append((new_start, new_end, start, end))
        self.text = "".join([*parts, source[old_end:]])

    def source_of(self, index: int) -> tuple[int, int]:
        """Return the source ``(start, end)`` span that produced the character at ``index``."""
        edit_idx = bisect.bisect_right(self._edits, index, key=lambda edit: edit[0]) - 1
        _, new_end, old_start, old_end = self._edits[edit_idx]
        if index < new_end:
            return old_start, old_end
        return old_end + index - new_end, old_end + index - new_end + 1


def _normalize_homoglyphs(text: str) -> Iterator[Edit]:
    """Drop invisible characters and fold homoglyphs and other Unicode variants to ASCII."""
    for match in re.finditer(_NON_LATIN_CHAR, text):
        char = match[0]
        category = unicodedata.category(char)
        if char in _HOMOGLYPHS:
            yield *match.span(), _HOMOGLYPHS[char]
        elif category == "Cf":
            yield *match.span(), ""
        elif category == "Pd":
            yield *match.span(), "-"
        elif category == "Nd":
            yield *match.span(), str(unicodedata.decimal(char))
        elif (
            len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            # A superscript digit is a footnote or an exponent, not part of the preceding number.
            if not unicodedata.decomposition(char).startswith("<super>"):
                yield *match.span(), normalized


def _restore_at_signs(text: str) -> Iterator[Edit]:
    """Replace a bracketed "at" with @, and a bare "at" if it is likely part of an email address.

    "Look at example.com" and "read index.html at example.com" are prose. To avoid such false
    positives, a bare "at" must be capitalized, precede a domain with an obfuscated dot, or follow a
    local part that is not a plain word and either looks like a username or follows an email keyword.
    """
    for match in _OBFUSCATED_AT.finditer(text):
        if match[0] == " at " and not re.search(_OBFUSCATED_DOT, match[1], re.I):
            start = text.rfind(" ", 0, match.start()) + 1
            local_part = text[start : match.start()]
            is_plain_word = not re.search(
                r"[A-Za-z][._+]?[0-9]|\w[._+][A-Za-z]", local_part
            )
            has_context = _EMAIL_CONTEXT.search(
                text, max(start - _EMAIL_CONTEXT_CHARS, 0), start
            )
            if is_plain_word or not (
                has_context or _NUMBERED_USERNAME.search(local_part)
            ):
                continue
        yield *match.span(), "@"


def _restore_dots(text: str) -> Iterator[Edit]:
    for match in re.finditer(_OBFUSCATED_DOT, text, re.I):
        yield *match.span(), "."


def _restore_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits within a digit sequence, using the sequence's dominant language.

    A single digit word at either end of a number is left unchanged, as in "555-0100 one more time".
    """
    # The dotted capital I is the only letter that gets longer when lowercased, shifting offsets.
    text = text.replace("İ", "I").lower()
    for number in _NUMBER.finditer(text):
        if number[1] not in ("", "+"):
            yield *number.span(1), "+"
        words = list(_SPACED_WORD.finditer(text, *number.span(2)))
        digit_map = max(
            _DIGIT_WORD_MAPS, key=lambda names: sum(word[1] in names for word in words)
        )
        words = [word for word in words if word[1] in digit_map]
        if len(words) == 1 and set(words[0].span()) & set(number.span(2)):
            continue
        for word in words:
            yield word.start(), word.start(1), ""
            yield *word.span(1), digit_map[word[1]]
            yield word.end(1), word.end(), ""


def _split_adjacent_numbers(text: str) -> Iterator[Edit]:
    """Insert a delimiter between an unbroken card number or IP address and digits one space away.

    Otherwise a phone number followed by a card number is read as one number, too long for either.
    """
    for match in _UNBROKEN_CARD_OR_IP.finditer(text):
        start, end = match.span()
        if re.fullmatch("[0-9] ", text[max(start - 2, 0) : start]):
            yield start, start, ","
        if re.fullmatch(" [0-9]", text[end : end + 2]):
            yield end, end, ","
