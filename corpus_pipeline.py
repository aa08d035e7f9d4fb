"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that later stages skip low-quality documents. Near-duplicate removal
runs before redaction, which would make distinct documents more similar. Each stage writes its
output as Parquet to the shared checkpoint directory, and the next stage reads it from there.

Stages are evaluated lazily, at write time, so each one leaves the reduced Arrow batch size set on
the session. ``run`` restores the original value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from loggrove.llm.near_duplicates import drop_near_duplicates
from loggrove.llm.packing import pack_documents
from loggrove.llm.personal_data import redact_pii
from loggrove.llm.quality import MIN_QUALITY_SCORE, fit_classifier, is_held_out
from loggrove.session import new_scratch_path, session_conf

# At Spark's default batch size, full documents would use hundreds of megabytes of off-heap memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled corpus.

    Null or empty text scores like a typical document, and long text is not truncated. The threshold
    is inclusive. Duplicate rows are kept or dropped together. If there are no labels, all documents
    are kept. Other columns pass through unchanged, regardless of name. Empty input returns no rows.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~is_held_out(col("doc_id"))
    )
    return docs.filter(
        fit_classifier(corpus, labels).score("text") >= MIN_QUALITY_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates, breaking ties by smallest id.

    Null and empty texts form one cluster, and long text is not truncated. Duplicate rows are kept
    once, and rows with a null id are always kept. Other columns pass through unchanged, regardless
    of name. Empty input returns no rows.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return drop_near_duplicates(docs, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Keeps all rows, even duplicates.

    Null and empty texts are unchanged, and long text is scanned in full. Overlapping or tied spans
    are merged into one placeholder. Other columns pass through unchanged, regardless of name. Empty
    input returns no rows.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return docs.withColumn("text", redact_pii("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences of 4,096 tokens and return the document chunks.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed.
    Documents of equal length are ordered by id. All rows are packed, including duplicates and rows
    with a null id. Other columns are dropped, regardless of name. Empty input returns no rows.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chunks = pack_documents(docs, tokenizer_file, end_id=2, window=4096)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with session_conf(spark, {ARROW_BATCH_SETTING: ARROW_BATCH_BYTES}):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
            docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
