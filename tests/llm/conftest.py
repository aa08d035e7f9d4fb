from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

# Synthetic edge cases for tokenizers, splitters and offset arithmetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t  \n",
    "one",
    "It's they're I'M we'll  double  spaces   \n\nand. trailing, ",
    "a  b  c　\nd\u0085 e  f\x1c g\x00h\x7f i",
    "é é İstanbul ΟΔΟΣ. ß ǅ ﬁ 12,345.67 ½ ²",
    "漢字かな交じり文。 한국어 Привет, мир. 👩‍👩‍👧 🙂🙂",
    "x <|endoftext|> y  <|startoftext|>z<|endoftext|><|ENDOFTEXT|> </w> a</w>b",
    "a" * 5001,
    "ab" * 3000 + " !!!!!!!!!!!!!!!!!!!!!!!!! ....,,,, -----",
    " ".join(f"word{i % 997}" for i in range(30_000)),
    "twice the same",
    "twice the same",
]


@pytest.fixture(scope="session")
def texts(small_dir) -> dict[int, str | None]:
    """Return edge-case and sample texts keyed by unordered, non-contiguous IDs."""
    sample_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()[
        :80
    ]
    return {
        i * 37 % 101 - 5: text for i, text in enumerate(EDGE_CASE_TEXTS + sample_texts)
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Return the texts as a DataFrame whose extra columns collide with the jobs' column names."""
    colliding_cols = "ids start tail number score spans sketch signature component digest part".split()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in colliding_cols)]
    )
    rows = [(doc_id, text, *colliding_cols) for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def byte_bpe_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="session")
def word_bpe_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
