"""Audit how term distributions differ between the sources of a corpus, per language.

A *group* is a (language, source) pair. Its smoothed relative *frequency* of a term is a fixed-point
integer in billionths, and the *excess* of a frequency p over a frequency q is the chi-square
summand (p - q)^2 / q, rounded down. All arithmetic is exact, so the report does not depend on
partitioning.

**Distinctive terms.** A term can only outrank another if it is not *dominated* by it: a term that
is at least as frequent in the group, at most as frequent in the language, and earlier in UTF-8
order always ranks first. The top k are therefore in the *k-skyband*, the terms with fewer than k
dominators (Papadias et al., 2005). Skybands are computed per vocabulary shard and combined in a
tree merge, and only the remaining candidates are scored and ranked.

**Distances between sources** are sums over the whole vocabulary. Most terms are absent from most
sources, so each shard sums those in closed form and visits only the terms that two sources share.
"""

from __future__ import annotations

import itertools
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from loggrove.llm.runs import build_byte_mask, find_runs, to_terminated_bytes
from loggrove.llm.tasks import split_batches_by_size
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize, materialize_as_table

FIXED_POINT_SCALE = 1_000_000_000

# Terms consist of ASCII letters and any non-ASCII characters. Only A to Z are lowercased.
_IS_TERM_BYTE = build_byte_mask([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_CASE_FOLD_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8) * _IS_TERM_BYTE

_BATCH_BYTES = 1 << 20
_MAX_PENDING_COUNTS = 1 << 21
_MERGE_FAN_IN = 32
_SWEEP_ROWS = 512
_CANDIDATE_SCHEMA = (
    "lang string, source string, shard long, term string, n long, n_in_lang long"
)


def audit_sources(
    docs: DataFrame,
    top_terms: int = 200,
    min_docs: int = 3,
    shard_counts: int = 250_000,
) -> DataFrame:
    """Return the distances to other sources and the distinctive terms per ``lang`` and ``source``.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where
    ``part`` is ``pair``, the item is another source in the same language and the value is the
    excess over that source, summed over all terms. Where it is ``term``, the items are the
    ``top_terms`` terms with the greatest excess over the whole language, among those that are
    overrepresented in the source. Only terms in at least ``min_docs`` documents of the language are
    included. ``shard_counts`` is the approximate number of (source, term) counts per shard and does
    not affect the result.

    A null ``text``, ``lang`` or ``source`` is treated as the empty string. A source without terms
    is still compared, and in a language without terms all distances are 0. Texts are never
    truncated. Duplicate rows count as separate documents. Ties are broken by the item's UTF-8
    bytes. Other columns are ignored. Empty input returns no rows.
    """
    docs = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in ("lang", "source", "text"))
    )
    terms = materialize_as_table(build_vocabulary(docs, min_docs))
    groups = materialize(_compute_group_sizes(docs, terms, shard_counts))
    shards = lookup_join(
        terms, groups.select("lang", "n_shards").distinct(), ["lang"]
    ).withColumn("shard", pmod(xxhash64("term"), "n_shards"))

    n_shards = groups.agg(F.max("n_shards")).first()[0] or 0
    p = _scaled_frequency("n", "size")
    q = _scaled_frequency("n_in_lang", "lang_size")
    scored_terms = (
        lookup_join(
            compute_term_skybands(shards, n_shards, top_terms),
            groups,
            ["lang", "source"],
        )
        .filter(p > q)
        .withColumns(
            {"item": col("term"), "value": call_function("div", (p - q) * (p - q), q)}
        )
    )
    ranked_terms = _to_ranked_output(scored_terms, "term").filter(
        col("rank") <= top_terms
    )
    return _to_ranked_output(
        compute_source_distances(shards, groups), "pair"
    ).unionByName(ranked_terms)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances per language and each source's top 200 distinctive terms."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def build_vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return each frequent ``term`` per ``lang``, with ``n_in_lang`` and per-source ``counts``.

    Map-side aggregation means that even the most frequent term shuffles only about one row per task
    and source.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter()
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            counter.add(batch)
            if counter.n_pending > _MAX_PENDING_COUNTS:
                yield from counter.totals()
                counter = TermCounter()
        yield from counter.totals()

    return (
        docs.mapInArrow(
            count_terms, "lang string, source string, term string, n long, n_docs long"
        )
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("n_in_lang"),
            F.sum("n_docs").alias("n_docs"),
            collect_list(struct("source", "n")).alias("counts"),
        )
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    )


class TermCounter:
    """Accumulates term and document frequencies per group across batches."""

    def __init__(self) -> None:
        self.n_pending = 0
        self._groups: dict[tuple[str, str], int] = {}
        self._terms: list[pa.Array] = []
        self._counts: list[tuple[np.ndarray, ...]] = []

    def add(self, batch: pa.RecordBatch) -> None:
        """Count the terms in a batch with ``text``, ``lang`` and ``source`` columns."""
        group_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in group_keys]
        )
        data, bounds = to_terminated_bytes(batch["text"])
        data = _CASE_FOLD_TABLE.take(data)
        terms = find_runs(data, bounds, data > 0)

        doc_term_keys, term_counts = np.unique(
            terms.rows << 32 | terms.ids, return_counts=True
        )
        term_ids = (doc_term_keys & 0xFFFFFFFF) + sum(map(len, self._terms))
        counts = _sum_by_key(
            group_ids[doc_term_keys >> 32] << 32 | term_ids,
            term_counts,
            np.ones_like(term_counts),
        )
        self._terms.append(terms.distinct)
        self._counts.append(counts)
        self.n_pending += len(counts[0]) + len(batch)

    def totals(self) -> Iterator[pa.RecordBatch]:
        """Yield the accumulated counts, with one row per group and term."""
        if not self._counts:
            return
        terms = pa.concat_arrays(self._terms).view(pa.string()).dictionary_encode()
        keys, n, n_docs = map(np.concatenate, zip(*self._counts))
        keys = keys >> 32 << 32 | terms.indices.to_numpy()[keys & 0xFFFFFFFF]
        keys, n, n_docs = _sum_by_key(keys, n, n_docs)
        lang, source = (
            pa.array(names).take(keys >> 32) for names in zip(*self._groups)
        )
        columns = [lang, source, terms.dictionary.take(keys & 0xFFFFFFFF), n, n_docs]
        yield from pa.table(
            columns, ["lang", "source", "term", "n", "n_docs"]
        ).to_batches(1 << 16)


def compute_term_skybands(shards: DataFrame, n_shards: int, k: int) -> DataFrame:
    """Return each group's k-skyband: the terms dominated by fewer than ``k`` of its other terms."""

    def compute_shard_skybands(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("term")
        counts = shard["counts"].combine_chunks()
        terms = shard.drop_columns("counts").take(counts.value_parent_indices())
        source, n = counts.flatten().flatten()
        return _compute_source_skybands(
            terms.append_column("source", source).append_column("n", n), k
        )

    def merge_skybands(skybands: pa.Table) -> pa.Table:
        return _compute_source_skybands(skybands.sort_by("term"), k)

    candidates = (
        shards.select("lang", "shard", "term", "n_in_lang", "counts")
        .groupBy("lang", "shard")
        .applyInArrow(compute_shard_skybands, _CANDIDATE_SCHEMA)
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _MERGE_FAN_IN)
        candidates = (
            candidates.withColumn("shard", floor(col("shard") / _MERGE_FAN_IN))
            .groupBy("lang", "source", "shard")
            .applyInArrow(merge_skybands, _CANDIDATE_SCHEMA)
        )
    return candidates


def find_k_skyband(n: np.ndarray, n_in_lang: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of terms with fewer than ``k`` dominators, given terms in UTF-8 order.

    Dominance is transitive, so a term with k dominators has k in the skyband. The sweep therefore
    compares each block of terms only with the current skyband, then compares the block's remaining
    candidates with each other.
    """

    def dominance_matrix(dominators: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (n[dominators] >= n[targets, None]) & (
            n_in_lang[dominators] <= n_in_lang[targets, None]
        )

    # Most terms are rare and share their pair of counts with many others, so deduplicate by pair.
    source_rank, lang_rank = (
        np.unique(counts, return_inverse=True)[1] for counts in (n, n_in_lang)
    )
    pair_keys = source_rank * len(n) + lang_rank

    skyband = np.empty(0, np.intp)
    for start in range(0, len(n), _SWEEP_ROWS):
        _, first_indices, inverse = np.unique(
            pair_keys[start : start + _SWEEP_ROWS], True, True
        )
        n_dominators = dominance_matrix(skyband, start + first_indices).sum(axis=1)[
            inverse
        ]
        candidates = start + np.flatnonzero(n_dominators < k)
        n_block_dominators = np.tril(dominance_matrix(candidates, candidates), -1).sum(
            axis=1
        )
        skyband = np.append(
            skyband,
            candidates[n_dominators[candidates - start] + n_block_dominators < k],
        )
    return skyband


def compute_source_distances(shards: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the total excess (``value``) of each ``source`` over every other source (``item``)."""

    def compute_shard_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("is_term")
        rows = shard["counts"].combine_chunks()
        source_names, sizes = rows[:1].flatten().flatten()
        sources, n = rows[1:].flatten().flatten()
        columns = (
            rows[1:].value_lengths(),
            pc.index_in(sources, source_names),
            n,
            sizes,
        )
        for source, sums in zip(
            source_names, iter_excess_sums(*(column.to_numpy() for column in columns))
        ):
            key_columns = [
                pa.repeat(value, len(source_names))
                for value in (shard["lang"][0], source)
            ]
            yield pa.record_batch(
                [*key_columns, source_names, sums], ["lang", "source", "item", "value"]
            )

    # Add a header row to every shard that lists all sources of its language and their sizes.
    header_rows = (
        groups.groupBy("lang", "n_shards")
        .agg(collect_list(struct("source", col("size").alias("n"))).alias("counts"))
        .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
    )
    return (
        shards.select("lang", "shard", "counts", lit(True).alias("is_term"))
        .union(header_rows.select("lang", "shard", "counts", lit(False)))
        .groupBy("lang", "shard")
        .applyInArrow(
            compute_shard_distances,
            "lang string, source string, item string, value long",
        )
        .filter(col("source") != col("item"))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def iter_excess_sums(
    n_sources: np.ndarray, sources: np.ndarray, n: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each source's excess over every source, summed over the given terms.

    The input is a sparse term-by-source matrix: term t has the next ``n_sources[t]`` entries of the
    counts ``n``, and ``sources`` holds the source index of each entry.
    """

    def compute_frequency(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            1 + FIXED_POINT_SCALE * (counts.astype(object) + 1) // sizes.astype(object)
        ).astype(np.int64)

    def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    # Bucket terms by (count, source), since all terms in a bucket have the same frequency.
    buckets, bucket_ids, n_terms = np.unique(
        n * len(sizes) + sources, False, True, True
    )
    bucket_counts, bucket_sources = np.divmod(buckets, len(sizes))
    bucket_freqs = compute_frequency(bucket_counts, sizes[bucket_sources])
    absent_freqs = compute_frequency(0 * sizes, sizes)
    freqs = bucket_freqs[bucket_ids]
    term_starts = np.repeat(n_sources.cumsum() - n_sources, n_sources)
    term_widths = np.repeat(n_sources, n_sources)

    for source, source_indices in enumerate(_indices_by_group(sources, len(sizes))):
        # Start with a baseline that assumes this source contains none of the terms.
        absent_excess = excess(absent_freqs[source], absent_freqs)
        other_only_delta = (
            excess(absent_freqs[source], bucket_freqs) - absent_excess[bucket_sources]
        )
        sums = len(n_sources) * absent_excess
        np.add.at(sums, bucket_sources, n_terms * other_only_delta)
        # Adjust for this source's terms, assuming that no other source contains them.
        is_source_bucket = bucket_sources == source
        sums += n_terms[is_source_bucket] @ (
            excess(bucket_freqs[is_source_bucket, None], absent_freqs) - absent_excess
        )
        # Correct for each term that also occurs in another source.
        widths = term_widths[source_indices]
        shared_indices = np.repeat(
            term_starts[source_indices] - widths.cumsum() + widths, widths
        )
        shared_indices += np.arange(len(shared_indices))
        p, other_sources = (
            np.repeat(freqs[source_indices], widths),
            sources[shared_indices],
        )
        shared_delta = (
            excess(p, freqs[shared_indices])
            - excess(p, absent_freqs[other_sources])
            - other_only_delta[bucket_ids[shared_indices]]
        )
        np.add.at(sums, other_sources, shared_delta)
        yield sums


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys and the per-key sums of each column."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], *(
        np.add.reduceat(column[order], group_starts) for column in columns
    )


def _indices_by_group(group_ids: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the row indices of each group in ascending order."""
    order = np.argsort(group_ids, kind="stable")
    bounds = np.searchsorted(group_ids[order], np.arange(n_groups + 1))
    return [order[start:stop] for start, stop in itertools.pairwise(bounds)]


def _compute_source_skybands(terms: pa.Table, k: int) -> pa.Table:
    """Return each source's k-skyband. Rows must be from one language and sorted by term."""
    sources = terms["source"].combine_chunks().dictionary_encode()
    n = terms["n"].to_numpy()
    n_in_lang = terms["n_in_lang"].to_numpy()
    rows_by_source = _indices_by_group(
        sources.indices.to_numpy(), len(sources.dictionary)
    )
    return terms.take(
        np.concatenate(
            [
                rows[find_k_skyband(n[rows], n_in_lang[rows], k)]
                for rows in rows_by_source
            ]
        )
    )


def _compute_group_sizes(
    docs: DataFrame, terms: DataFrame, shard_counts: int
) -> DataFrame:
    """Return each group's frequency denominators (``size``, ``lang_size``) and ``n_shards``."""
    term_counts = terms.select("lang", posexplode("counts")).select(
        "lang", "col.source", "col.n", (col("pos") == 0).alias("is_first")
    )
    groups = (
        term_counts.unionByName(docs.select("lang", "source"), allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(
            zeroifnull(F.sum("n")).alias("n"),
            count("n").alias("n_counts"),
            count_if("is_first").alias("n_terms"),
        )
    )
    n, n_counts, n_terms = (
        F.sum(name).over(Window.partitionBy("lang"))
        for name in ("n", "n_counts", "n_terms")
    )
    return groups.select(
        "lang",
        "source",
        greatest(col("n") + n_terms, lit(1)).alias("size"),
        greatest(n + n_terms, lit(1)).alias("lang_size"),
        (1 + floor(n_counts / shard_counts)).alias("n_shards"),
    )


def _scaled_frequency(count_col: str, size_col: str) -> Column:
    """Return the smoothed relative frequency in billionths.

    Uses decimal arithmetic because the product can overflow 64 bits in a large corpus.
    """
    return 1 + call_function(
        "div",
        (col(count_col) + 1).cast("decimal(19)") * FIXED_POINT_SCALE,
        col(size_col),
    )


def _to_ranked_output(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )
    columns = [
        "lang",
        "source",
        lit(part).alias("part"),
        "item",
        "value",
        rank.alias("rank"),
    ]
    return df.select(*columns)


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1)::HUGEINT
                           // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, n, q,
           1 + 1000000000 * (coalesce(n, 0) + 1)::HUGEINT
               // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums ON (sums.lang, sums.source, sums.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""
