"""DuckDB reference queries that compute the expected results of the batch jobs for the tests."""

from loggrove.dataset import LAST_DAY_START, WATCHED_POD_UID
from loggrove.dataset_sql import (
    APP_TREES,
    EXPORT_CTES,
    POD_TREES,
    SWEPT_TREES,
    build_tree_ctes,
    build_with_clause,
    settings,
    tokens,
)
from loggrove.functions.tokens import ISO_TIMESTAMP

LOG_SCAN = f"""{build_with_clause(EXPORT_CTES)}
SELECT log_id, doc_version, ts, index_name, pod_uid, app, message FROM decoded WHERE doc IS NOT NULL
"""

VALIDATE_EXPORTS = rf"""{build_with_clause(EXPORT_CTES)}
SELECT file_name,
       CASE WHEN regexp_full_match(body, '[\s\x0B]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN log_id IS NULL THEN 'no_id'
            WHEN message IS NULL THEN 'no_message'
            ELSE 'ok' END AS verdict,
       count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line_no
FROM decoded GROUP BY ALL
"""

_CONTAINER_EXPORTS = "(FROM newest WHERE starts_with(index_name, 'filebeat-'))"

EXPORT_TO_TREES = f"""{build_with_clause(EXPORT_CTES, build_tree_ctes("pod_uid", _CONTAINER_EXPORTS))}
SELECT tree AS pod_uid, path, depth, kind, line_count FROM nodes
"""

UPSERT_EXPORTED_DOCS = f"""{build_with_clause(EXPORT_CTES)},
changes AS (
  SELECT newest.*, if(docs.log_id IS NULL, 'inserted', 'updated') AS outcome
  FROM newest LEFT JOIN docs ON docs.log_id = newest.log_id
  WHERE docs.log_id IS NULL OR doc_version > 1
)
FROM changes
UNION ALL
SELECT log_id, 1, ts, index_name, pod_uid, message, 'kept'
FROM docs ANTI JOIN changes USING (log_id)
"""

TEMPLATE_ARCHIVE = f"""{APP_TREES},
saved AS (
  SELECT log_id, sum(length(tokens[depth])) AS n FROM visits WHERE kind = 'literal' GROUP BY log_id
)
SELECT log_id, app,
       CASE WHEN is_matched THEN 'template' WHEN message IS NULL THEN 'missing' ELSE 'raw' END
         AS stored_as,
       if(is_matched, template, NULL) AS template, message,
       if(is_matched, coalesce(n, 0), 0)::BIGINT AS n_saved
FROM docs LEFT JOIN placed USING (log_id) LEFT JOIN saved USING (log_id)
"""

_LINKED_NODES = """
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY tree ORDER BY depth, split(path, '/')) - 1 AS node_id
  FROM nodes
),
edges AS (
  SELECT c.tree, c.node_id AS child_id, p.node_id AS parent_id
  FROM numbered c JOIN numbered p ON p.tree IS NOT DISTINCT FROM c.tree AND p.path = c.parent_path
),
families AS (
  SELECT tree, parent_id, list(child_id ORDER BY child_id) AS ids FROM edges GROUP BY ALL
),
linked AS (
  SELECT n.*, e.parent_id, coalesce(f.ids, []) AS child_ids,
         concat('Node:', node_id, ' ', token, ' ', line_count,
                ' [ ', array_to_string(f.ids, ' ') || ' ', ']') AS label
  FROM numbered n
  LEFT JOIN edges e ON e.tree IS NOT DISTINCT FROM n.tree AND e.child_id = n.node_id
  LEFT JOIN families f ON f.tree IS NOT DISTINCT FROM n.tree AND f.parent_id = n.node_id
)"""

_WATCHED_POD_DOCS = f"(FROM docs WHERE pod_uid = '{WATCHED_POD_UID}')"
_WATCHED_CONTAINER_DOCS = (
    f"(FROM {_WATCHED_POD_DOCS} WHERE starts_with(index_name, 'filebeat-'))"
)

POD_TREE_REPORT = f"""{build_with_clause(build_tree_ctes("0", _WATCHED_CONTAINER_DOCS), _LINKED_NODES)}
SELECT node_id, depth AS level, concat('(', depth, ',', label, ')') AS report_line
FROM linked WHERE len(child_ids) > 0
"""

PARSER_TREE = f"""{build_with_clause(build_tree_ctes("0", _WATCHED_POD_DOCS), _LINKED_NODES)}
SELECT path, parent_path, node_id, depth, kind, token, line_count, pf, is_optional, is_end
FROM numbered
UNION ALL
SELECT '', NULL, 0, 0, 'root', '', 0, NULL, false, false WHERE NOT EXISTS (FROM nodes)
"""

PARSER_TREE_PER_SOURCE = f"{POD_TREES} SELECT * RENAME (tree AS pod_uid) FROM nodes"

TREE_TABLE = f"{APP_TREES} SELECT * RENAME (tree AS app) FROM nodes"

_SELECTED_LINES = r"""
valid AS (
  SELECT *, replace(regexp_escape(regexp_replace(index_pattern, '/$', '')), '\*', '.*') AS pattern
  FROM tree_requests
  WHERE match_field IS NULL OR match_field IN (
    'kubernetes.namespace', 'kubernetes.pod.uid', 'kubernetes.pod.name', 'kubernetes.node.name',
    'kubernetes.labels.app')
),
selected AS (
  SELECT request_id, log_id, message
  FROM valid JOIN (SELECT DISTINCT index_name FROM docs) ON regexp_full_match(index_name, pattern)
  JOIN docs USING (index_name)
  WHERE match_field IS NULL OR match_value = CASE match_field
    WHEN 'kubernetes.namespace' THEN kubernetes.namespace
    WHEN 'kubernetes.pod.uid' THEN pod_uid
    WHEN 'kubernetes.pod.name' THEN kubernetes.pod.name
    WHEN 'kubernetes.node.name' THEN kubernetes.node.name
    ELSE app END
)"""

REQUESTED_TREES = f"""{build_with_clause(_SELECTED_LINES, build_tree_ctes("request_id", "selected"))}
SELECT request_id, coalesce(path, '') AS path, coalesce(depth, 0) AS depth,
       coalesce(line_count, 0) AS line_count
FROM valid LEFT JOIN nodes ON tree = request_id
"""

REFRESH_STORED_TREES = f"""{POD_TREES},
touched AS (
  SELECT pod_uid, max(ingested_at) >= '{LAST_DAY_START}' AS is_refreshed
  FROM docs WHERE message IS NOT NULL GROUP BY pod_uid
)
SELECT pod_uid, path, depth, line_count, is_refreshed
FROM nodes JOIN touched ON tree IS NOT DISTINCT FROM pod_uid
"""

RESUME_TREE_BUILD = f"""{APP_TREES}
SELECT tree AS app, path, depth, line_count, if(depth <= 5, 1, 2) AS run_no FROM nodes
"""

THRESHOLD_SWEEP = f"""{SWEPT_TREES}
SELECT tree.setting_id, tree.app, path, depth, line_count, is_optional, is_end FROM nodes
"""

_KEY_VALUE_TOKENS = tokens("""translate(message, '{}[]"', '')""", r"[=,\s\x0B]+")

CUSTOM_TOKENIZER_TREES = f"""{build_with_clause(build_tree_ctes("app", split=_KEY_VALUE_TOKENS))}
SELECT tree AS app, path, kind, token, line_count FROM nodes
"""

_TIMESTAMP_STRIPPED_DOCS = f"""(
  SELECT app, log_id, regexp_replace(message, '^{ISO_TIMESTAMP} *', '') AS message FROM docs
)"""

TIMESTAMP_STRIPPED_TREES = f"""{build_with_clause(build_tree_ctes("app", _TIMESTAMP_STRIPPED_DOCS))}
SELECT tree AS app, path, depth, line_count FROM nodes
"""

DEEP_PARSER_TREES = f"""{build_with_clause(build_tree_ctes("app", parameters=settings(max_levels=32)))}
SELECT tree AS app, path, depth, line_count FROM nodes
"""

NODE_NUMBERING = f"""{POD_TREES}, {_LINKED_NODES}
SELECT tree AS pod_uid, path, node_id, parent_id, child_ids FROM linked
"""

NODE_CHILDREN = f"""{POD_TREES}
SELECT tree AS pod_uid, parent_path AS path,
       list(token ORDER BY line_count DESC, kind, token) AS child_tokens,
       list(line_count ORDER BY line_count DESC) AS child_counts
FROM nodes WHERE depth > 0 GROUP BY tree, parent_path
"""

INTERNAL_NODES = f"""{POD_TREES}, {_LINKED_NODES}
SELECT tree AS pod_uid, path, depth, line_count, len(child_ids)::INT AS n_children
FROM linked WHERE n_children > 0
"""

NODE_LABELS = (
    f"{POD_TREES}, {_LINKED_NODES} SELECT tree AS pod_uid, node_id, label FROM linked"
)

TREE_REPORT = f"""{POD_TREES}, {_LINKED_NODES}
SELECT tree AS pod_uid, node_id, depth AS level, label FROM linked WHERE len(child_ids) > 0
"""
