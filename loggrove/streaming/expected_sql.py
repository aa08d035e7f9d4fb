"""DuckDB reference queries that compute the expected final output of each stream for tests."""

from loggrove.dataset_sql import (
    APP_TREES,
    EXPORT_CTES,
    MATCH_RESULTS,
    TREE_MATCH_CTES,
    build_tree_ctes,
    build_with_clause,
    tokens,
)

STREAM_INGEST_EXPORTS = f"{build_with_clause(EXPORT_CTES)} FROM newest"

STREAM_MISMATCH_ALERTS = f"""{MATCH_RESULTS}
SELECT log_id, app, pod_uid, status, path, fail_depth, fail_token, message
FROM verdicts WHERE status <> 'matched'
"""

STREAM_MISMATCH_RATES = f"""{MATCH_RESULTS},
windowed AS (
  SELECT app, status,
         time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM verdicts WHERE ts IS NOT NULL AND status <> 'no_tree'
)
SELECT app, window_start, count(*) AS n_lines,
       count(*) FILTER (status = 'mismatch') AS n_mismatched,
       n_mismatched / n_lines AS mismatch_rate
FROM windowed GROUP BY app, window_start
"""

STREAM_MISMATCH_BURSTS = f"""{MATCH_RESULTS},
misfits AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY pod_uid ORDER BY ts) + INTERVAL 5 MINUTES AS is_apart
  FROM verdicts WHERE status = 'mismatch' AND pod_uid IS NOT NULL AND ts IS NOT NULL
),
bursts AS (
  SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY pod_uid ORDER BY ts) AS burst FROM misfits
)
SELECT pod_uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_lines,
       min(log_id) AS example_log_id
FROM bursts GROUP BY pod_uid, burst HAVING n_lines >= 3
"""

STREAM_NODE_COUNTS = f"""{MATCH_RESULTS}
SELECT n.tree AS app, n.path, line_count, count(log_id) AS n_hits, max(ts) AS last_hit_ts
FROM nodes n LEFT JOIN hits h ON h.tree IS NOT DISTINCT FROM n.tree AND h.path = n.path
GROUP BY ALL
"""

STREAM_TREE_REFRESH = f"{APP_TREES} SELECT tree AS app, path, line_count FROM nodes"

_DAILY_CTES = f"""
dated AS (SELECT *, ingested_at::DATE AS log_day FROM docs WHERE message IS NOT NULL),
later AS MATERIALIZED (
  SELECT *, {tokens()} AS tokens,
         max(log_day) OVER (PARTITION BY app ORDER BY log_day
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
           AS model_day,
         struct_pack(app, log_day := model_day) AS tree
  FROM dated
)"""

STREAM_DAILY_RELEARN = f"""{build_with_clause(_DAILY_CTES, build_tree_ctes("struct_pack(app, log_day)", "dated"), TREE_MATCH_CTES)}
SELECT app, log_day, model_day, count(*) AS n_lines,
       if(model_day IS NULL, NULL, count(*) FILTER (status = 'mismatch')) AS n_mismatched
FROM verdicts GROUP BY app, log_day, model_day
"""
