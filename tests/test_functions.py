from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from loggrove.functions import paths
from loggrove.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_hour,
    timestamp_ntz_literal,
    micros_between,
    parse_iso_utc,
    period_number,
)
from loggrove.functions.tokens import (
    ISO_TIMESTAMP,
    Tokenizer,
    extract_normalized_terms,
    extract_static_words,
)
from loggrove.sources.documents import matches_index_pattern
from tests.brute_force import tokenize
from tests.helpers import create_df


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
) -> None:
    input_df = create_df(spark, [(value,) for value in expected], f"x {data_type}")
    assert dict(input_df.select("x", expression).collect()) == expected


def test_default_tokenizer(spark):
    expected = {
        "a:b,c/d#e*f": ["a", "b", "c", "d", "e", "f"],
        '{"k": 69}': ["k", "69"],
        'a"b{c}d': ["abcd"],
        "/var/log": ["", "var", "log"],
        "a b, ": ["a", "b"],
        "": [""],
        "{}": [""],
        ":/": [],
        "a\tb\nc\x0bd\x0ce\rf": ["a", "b", "c", "d", "e", "f"],
        "a\u00a0b": ["a\u00a0b"],
        "a,\u2028": ["a", "\u2028"],
        "k=v [x] 1.5-a": ["k=v", "[x]", "1.5-a"],
        "w " * 20_000: ["w"] * 20_000,
        " " * 40_000 + "w" * 40_000: ["", "w" * 40_000],
        None: None,
    }
    assert_expression_results(spark, Tokenizer().tokens("x"), expected)


@pytest.mark.parametrize(
    "tokenizer",
    [
        Tokenizer(),
        Tokenizer(deleted="", delimiters="^-]\\&&\U0001f600"),
        Tokenizer("[a", "b"),
    ],
)
def test_tokenizer_matches_reference_implementation(spark, tokenizer):
    rng = random.Random(1)
    alphabet = 'ab{}":/ \n^-]\\&[\U0001f600'
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)}
    expected = {text: tokenize(text, tokenizer) for text in texts}
    assert_expression_results(spark, tokenizer.tokens("x"), expected)


def test_prefix_is_stripped_once_and_only_at_start(spark):
    expected = {
        "2025-03-03T01:02:03.5Z  up": "up",
        "2025-03-03 01:02:03 2025-03-03 01:02:04": "2025-03-03 01:02:04",
        "2025-03-03 01:02:03,\tup": ",\tup",
        "x\n2025-03-03 01:02:03": "x\n2025-03-03 01:02:03",
    }
    assert_expression_results(
        spark, Tokenizer(prefix_pattern=ISO_TIMESTAMP).strip("x"), expected
    )


def test_tokenizer_rejects_empty_delimiters():
    with pytest.raises(ValueError, match="delimiter"):
        Tokenizer(delimiters="")


def test_escaping_is_reversible(spark):
    words = ["", "%", "/", "%2F", "%252F", "a/%/b"]
    assert_expression_results(
        spark, paths.unescape(paths.escape(col("x"))), {word: word for word in words}
    )


def test_readable_patterns(spark):
    expected = {"": "", "/$": "", "/=/=a/<*>/$": " a <*>", "/==/=$/=1%25%2F": "= $ 1%/"}
    assert_expression_results(spark, paths.readable_pattern(col("x")), expected)


def test_asterisk_is_the_only_wildcard_in_index_patterns(spark):
    expected = {
        "a_b-*/": True,
        "*": True,
        "a*-1": True,
        "a__-*": False,
        "a%": False,
        "A*": False,
    }
    expected |= {"a_b": False, "a.b-1": False, "a_b-1//": False, "a\\": False}
    assert_expression_results(
        spark, matches_index_pattern(lit("a_b-1"), col("x")), expected
    )


def test_iso_timestamps_are_parsed_to_utc(spark):
    expected = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T10:30:00,25+08:00": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-08T23:00:00-0330": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T03:30:00+01": datetime(2025, 3, 9, 2, 30),
    }
    expected |= dict.fromkeys(
        ["now", "2025", "2025-02-30T00:00:00", "2025-03-09T02:30:00+99:00"]
    )
    assert_expression_results(spark, parse_iso_utc(col("x")), expected)


def test_time_arithmetic_ignores_session_time_zone(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected_hours = {
        in_dst_gap: datetime(2025, 3, 9, 2),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_expression_results(
        spark, truncate_to_hour(col("x")), expected_hours, "timestamp_ntz"
    )
    expected_periods = {
        in_dst_gap: 483_746,
        before_epoch: -1,
        datetime(2025, 3, 9, 2, 59, 59, 999_999): 483_746,
    }
    assert_expression_results(
        spark,
        period_number(col("x"), MICROS_PER_HOUR),
        expected_periods,
        "timestamp_ntz",
    )
    elapsed_micros = micros_between(
        timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30)), col("x")
    )
    assert_expression_results(
        spark, elapsed_micros, {in_dst_gap: MICROS_PER_HOUR}, "timestamp_ntz"
    )


def test_static_words_ignore_log_format_and_ids(spark):
    messages = [
        "[warn] Peer 10.0.0.1 lost",
        '{"level":"error","msg":"peer db.local lost req-1f"}',
    ]
    assert_expression_results(
        spark, extract_static_words(col("x")), dict.fromkeys(messages, ["peer", "lost"])
    )


def test_normalized_terms_preserve_numeric_magnitude(spark):
    expected = {"GET 503 in 4321 ms u77": ["get", "500", "in", "4000", "ms", "id"]}
    assert_expression_results(spark, extract_normalized_terms(col("x")), expected)
