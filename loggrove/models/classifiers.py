"""Supervised classifiers for manually labelled data. Each trains only on the labels passed in."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    log1p,
    sqrt,
    when,
)

from loggrove.analysis.evaluation import is_held_out_line
from loggrove.dataset import (
    LINE_LABELS_SCHEMA,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    POD_LABELS_SCHEMA,
)
from loggrove.functions.tokens import (
    ERROR_WORDS_PATTERN,
    extract_normalized_terms,
    extract_static_words,
)
from loggrove.operators.parsing import parse_lines
from loggrove.session import materialize
from loggrove.sources.documents import require_message, with_origin

_N_FEATURES = 1 << 16


def score_line_anomalies(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` from 0 to 1 per line, trained on the ``is_anomaly`` label.

    Uses logistic regression on the line's output stream, unigrams and bigrams.
    """
    terms = array_prepend(
        extract_normalized_terms(col("message")), coalesce("log_stream", lit(""))
    )
    lines = require_message(docs).select("log_id", "log_stream", "message")
    valid_labels = labels.select("log_id", col("is_anomaly").alias("label")).dropna()
    train_df = _add_hashed_features(lines.join(valid_labels, "log_id"), terms)
    estimator = LogisticRegression(regParam=0.02, maxIter=15)
    return _fit_and_score(
        _add_hashed_features(lines, terms), train_df, estimator
    ).select("log_id", "score")


def categorize_lines(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` per line, trained on the ``category`` label.

    Uses naive Bayes on unigrams and bigrams, which needs a single pass over the labelled lines.
    """
    terms = extract_static_words(col("message"))
    lines = require_message(docs).select("log_id", "message")
    train_df = materialize(
        lines.join(labels.select("log_id", "category").dropna(), "log_id")
    )
    if train_df.isEmpty():
        return lines.select(
            "log_id", lit(None).cast("string").alias("predicted_category")
        )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    model = NaiveBayes(smoothing=0.1).fit(
        _add_hashed_features(indexer.transform(train_df), terms)
    )
    category = get(lit(indexer.labelsArray[0]), col("prediction").cast("int"))
    return model.transform(_add_hashed_features(lines, terms)).select(
        "log_id", category.alias("predicted_category")
    )


def score_pod_failures(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``n_lines`` and a ``score`` from 0 to 1 per pod, trained on the ``failed`` label.

    Uses logistic regression on three line-level flags: contains an error word, was written to
    stderr, and matches no template. The features for each flag are the count and fraction of
    flagged lines, and whether the pod's log ends with one.
    """
    n_lines = count("*")
    features = [log1p(n_lines)]
    flags = {
        "is_error": col("message").rlike(ERROR_WORDS_PATTERN),
        "is_stderr": col("log_stream") == "stderr",
        "is_unmatched": ~col("is_matched"),
    }
    for flag in map(col, flags):
        n_flagged = count_if(flag)
        is_last_flagged = F.max(when(flag, col("ts"))) == F.max("ts")
        features += [
            log1p(n_flagged),
            sqrt(n_flagged / n_lines),
            when(is_last_flagged, 1).otherwise(0),
        ]
    pods = materialize(
        parsed.filter(col("pod_uid").isNotNull())
        .withColumns(flags)
        .groupBy("pod_uid")
        .agg(
            n_lines.alias("n_lines"),
            array_to_vector(array(*features)).alias("features"),
        )
    )
    train_df = pods.join(
        labels.select("pod_uid", col("failed").alias("label")), "pod_uid"
    )
    estimator = LogisticRegression(regParam=0.02, maxIter=15)
    return _fit_and_score(pods, train_df, estimator).select(
        "pod_uid", "n_lines", "score"
    )


def is_held_out_pod() -> Column:
    """Return whether a pod is in the 50% holdout set used for evaluation."""
    return col("pod_uid").rlike("^[0-7]")


def line_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each line is anomalous."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    labels = labels.filter(~is_held_out_line())
    scores = score_line_anomalies(docs, labels)
    return scores.select("log_id", is_held_out_line().alias("is_held_out"), "score")


def line_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's category, such as storage, auth or failure."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(LINE_LABELS_SCHEMA).parquet(
        f"{data_dir}/line_labels.parquet"
    )
    labels = labels.filter(~is_held_out_line())
    predictions = categorize_lines(docs, labels)
    return predictions.select(
        "log_id", is_held_out_line().alias("is_held_out"), "predicted_category"
    )


def pod_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each pod that has log lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    labels = spark.read.schema(POD_LABELS_SCHEMA).parquet(
        f"{data_dir}/pod_labels.parquet"
    )
    labels = labels.filter(~is_held_out_pod())
    lines = parse_lines(
        docs, PER_APP_LEARNER, ["pod_uid", "ts", "log_stream", "message"]
    )
    scores = score_pod_failures(lines, labels)
    return scores.select(
        "pod_uid", "n_lines", is_held_out_pod().alias("is_held_out"), "score"
    )


def _add_hashed_features(lines: DataFrame, terms: Column) -> DataFrame:
    """Add ``features``, a binary vector of each line's hashed unigrams and bigrams."""
    with_bigrams = NGram(inputCol="terms", outputCol="pairs").transform(
        lines.withColumn("terms", terms)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("terms", "pairs"))
    )


def _fit_and_score(
    df: DataFrame, train_df: DataFrame, estimator: LogisticRegression
) -> DataFrame:
    """Fit on ``train_df`` and add the positive-class probability to ``df`` as ``score``.

    The score is constant unless the training data contains both classes.
    """
    is_positive = (col("label") > 0).cast("double")
    train_df = materialize(train_df.select("features", is_positive.alias("label")))
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return df.withColumn("score", lit(positive_rate or 0.0))
    predictions = estimator.fit(train_df).transform(df)
    return predictions.withColumn("score", vector_to_array(col("probability"))[1])
