"""Test PII detection against reference regex patterns and on obfuscated identifiers.

All addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from loggrove.llm import personal_data
from tests.helpers import create_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.sub("[^0-9]", "", candidate)]
        luhn_sum = sum(
            int(c) for n, digit in enumerate(digits[::-1]) for c in str(digit << n % 2)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def generate_random_texts(fragments: list[str], n_texts: int) -> list[str]:
    rng = random.Random(8)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 22))) for _ in range(n_texts)
    ]


def test_unobfuscated_spans_match_reference_patterns():
    fragments = [
        *"a@@...-+ (0🙂",
        "b.c",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111 ",
        "11111111",
        "+49 30",
    ]
    n_spans = 0
    for text in generate_random_texts(fragments, 20_000):
        plain_spans = [
            span[:3] for span in personal_data.find_spans(text) if not span[3]
        ]
        assert plain_spans == reference_pii_spans(text), text
        n_spans += len(plain_spans)
    assert n_spans > 2000


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane dot doe at mail dot example dot com"),
        ("email", "jane.doe7 at example.com"),
        ("email", "jane @ example.net"),
        ("email", "jane_at_example_dot_com"),
        ("email", "jаne＠exаmple。cοm"),
        ("email", "ja​ne‍@­example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "４１１１–１１１１ ١١١١ 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one (five five five) 555-zero one zero zero"),
        ("phone", "+vier neun drei null eins zwei drei vier fünf"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    prefix = "🙂​ 𝐁old (dot) one two: "
    spans = personal_data.find_spans(f"{prefix}{disguise} un mot​.")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet at noon. At this point in time we are at the dot com.",
        "One two three, nine lives, version 2.0 and chapter 3.1.4² (at last).",
        "see v2 at github.com, read index.html at example.com, get song.mp3 at example.org",
        "Order 123456789 came on 2025-03-03.",
        "Привет, как дела? Всё хорошо.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert personal_data.find_spans(text) == []


def test_detects_email_with_spelled_out_at_after_context_keyword():
    assert personal_data.find_spans("E-mail: jane.doe at example.com") == [
        ("email", 8, 31, True)
    ]
    assert personal_data.find_spans("Contact us at example.com") == []


def test_phone_span_excludes_trailing_number_word():
    assert personal_data.find_spans("+1 555 555 0100 one more time") == [
        ("phone", 0, 15, False)
    ]


def test_detects_adjacent_phone_and_card_numbers():
    spans = personal_data.find_spans("+1 555 555 0100 4111111111111111")
    assert spans == [("card", 16, 32, True), ("phone", 0, 15, True)]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1.", "@", "+1", " ", "one ", "a dot ", "a at "]
)
def test_long_repetitive_input_runs_in_linear_time(unit):
    start = time.process_time()
    personal_data.find_spans(f"x at {unit * 100_000}@")
    assert time.process_time() - start < 10


def test_detect_pii_spans_does_not_skip_texts_with_pii(spark):
    fragments = [
        "a",
        "de",
        " at ",
        " AT ",
        " dot ",
        "_dot_",
        "_at_",
        ".",
        "-",
        "one ",
        "two",
        "plus ",
    ]
    texts = generate_random_texts(fragments, 5000)
    df = create_df(spark, zip(texts), "text string")
    for text, spans in df.select(
        "text", personal_data.detect_pii_spans("text")
    ).collect():
        assert list(map(tuple, spans)) == personal_data.find_spans(text)


def test_redacts_pii_and_preserves_other_text(spark, docs, texts):
    raw_text = "é jane dot doe@example.com, +4111 1111 1111 1111 and 10.0.0.1\n"
    df = create_df(spark, [(raw_text,), (None,), (raw_text,)], "text string")
    expected = "é [EMAIL], +[CARD] and [IP]\n"
    assert df.select(personal_data.redact_pii("text")).collect() == [
        (expected,),
        (None,),
        (expected,),
    ]

    for doc_id, text in docs.select(
        "doc_id", personal_data.redact_pii("text")
    ).collect():
        assert reference_pii_spans(text or "") == []
        assert text == texts[doc_id] or reference_pii_spans(texts[doc_id])
    assert docs.limit(0).select(personal_data.detect_pii_spans("text")).collect() == []


def test_sample_corpus_report_matches_reference(spark, small_dir):
    rows_by_doc_id = {
        row.doc_id: row
        for row in personal_data.personal_data_report(spark, small_dir).collect()
    }
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert rows_by_doc_id[doc["doc_id"]] == (
            doc["doc_id"],
            *counts,
            digest,
            serialised_spans,
            0,
        )
