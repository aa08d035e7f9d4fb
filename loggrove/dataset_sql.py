"""DuckDB common table expressions (CTEs) used to build the reference SQL for each query.

They implement the algorithm directly, one tree level at a time, and share no logic with the
Spark code.
"""

from __future__ import annotations

from loggrove.dataset import SECOND_WEEK_START

DOCS_CTE = """
docs AS MATERIALIZED (
  SELECT *, kubernetes.pod.uid AS pod_uid, kubernetes.labels.app AS app FROM log_docs
)"""

STRIPPED_MESSAGE = """regexp_replace(message, '[{}"]', '', 'g')"""
DELIMITERS = r"[:,/#*\s\x0B]+"


def settings(theta4: float = 0.1, theta5: float = 0.9, max_levels: int = 11) -> str:
    """Render the tree learning parameters as a SQL select list."""
    thetas = enumerate([0.1, 0.9, 0.9, theta4, theta5], start=1)
    select_items = [f"{value}::DOUBLE AS theta{index}" for index, value in thetas]
    return ", ".join([*select_items, f"{max_levels} AS max_levels"])


def tokens(text_expr: str = STRIPPED_MESSAGE, delimiters: str = DELIMITERS) -> str:
    """Build the SQL expression that tokenizes an already stripped message."""
    return f"""
    CASE WHEN regexp_full_match({text_expr}, '{delimiters}') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace({text_expr}, '{delimiters}$', ''), '{delimiters}')
    END"""


def build_tree_ctes(
    tree_key: str,
    source: str = "docs",
    parameters: str = settings(),
    split: str = tokens(),
) -> str:
    """Build CTEs that learn one tree from ``source`` per value of the expression ``tree_key``.

    Defines ``visits`` (one row per line and visited node), ``votes``, ``nodes`` and
    ``placed`` (one row per line).
    """
    vote_expr = """
      CASE WHEN depth >= max_levels OR depth > len(tokens) THEN NULL
           WHEN depth = len(tokens) THEN '/$'
           ELSE '/=' || replace(replace(tokens[depth + 1], '%', '%25'), '/', '%2F') END"""
    return f"""
arrivals AS (
  SELECT {tree_key} AS tree, log_id, {split} AS tokens, {parameters},
         '' AS path, NULL::VARCHAR AS parent_path, 0 AS depth, 'root' AS kind
  FROM {source} WHERE message IS NOT NULL
  UNION ALL (
    WITH cast_votes AS (SELECT *, {vote_expr} AS vote FROM arrivals),
    polled AS (
      SELECT *, count(*) OVER (PARTITION BY tree, path) AS total,
             count(vote) OVER (PARTITION BY tree, path, vote) / total > theta1 AS is_frequent
      FROM cast_votes
    ),
    decided AS (
      SELECT *, count(*) FILTER (is_frequent) OVER node / total
                > if(count(DISTINCT vote) FILTER (is_frequent) OVER node = 1, theta2, theta3)
                AS keeps
      FROM polled WINDOW node AS (PARTITION BY tree, path)
    )
    SELECT tree, log_id, tokens, theta1, theta2, theta3, theta4, theta5, max_levels,
           path || if(keeps, vote, '/<*>'), path, depth + 1,
           CASE WHEN NOT keeps THEN 'variable' WHEN vote = '/$' THEN 'end' ELSE 'literal' END
    FROM decided WHERE vote IS NOT NULL AND (is_frequent OR NOT keeps)
  )
),
visits AS MATERIALIZED (
  SELECT *, {vote_expr} AS vote, coalesce(tokens[depth + 1], '*') AS voted_token,
         count(*) OVER (PARTITION BY tree, path) AS line_count,
         depth = max(depth) OVER (PARTITION BY tree, log_id) AS is_last
  FROM arrivals
),
votes AS (
  SELECT tree, path, vote, voted_token AS token, depth + 1 AS depth, line_count,
         count(*) AS n_votes, count(*) / line_count AS pf, pf > any_value(theta1) AS is_frequent
  FROM visits WHERE vote IS NOT NULL GROUP BY tree, path, vote, voted_token, depth, line_count
),
counted AS (
  SELECT DISTINCT tree, path, parent_path, depth, kind, line_count, theta4, theta5,
         CASE kind WHEN 'root' THEN '' WHEN 'variable' THEN 'VAR' WHEN 'end' THEN '*'
                   ELSE tokens[depth] END AS token
  FROM visits
),
nodes AS MATERIALIZED (
  SELECT c.tree, c.path, c.parent_path, c.depth, c.kind, c.token, c.line_count,
         c.line_count / p.line_count AS pf,
         c.kind = 'end' AND pf > c.theta4 AS is_optional,
         c.kind = 'end' AND pf <= c.theta4 AND pf > c.theta5 AS is_end
  FROM counted c
  LEFT JOIN counted p ON p.tree IS NOT DISTINCT FROM c.tree AND p.path = c.parent_path
),
placed AS (
  SELECT tree, log_id, arg_max(path, depth) AS template, bool_or(vote IS NULL) AS is_matched,
         coalesce(list(tokens[depth] ORDER BY depth)
                  FILTER (kind = 'variable' AND depth <= len(tokens)), []) AS variables
  FROM visits GROUP BY tree, log_id
)"""


def build_with_clause(*ctes: str) -> str:
    """Build a ``WITH`` clause that defines ``docs`` and the given CTEs."""
    return "WITH RECURSIVE" + ",".join([DOCS_CTE, *ctes])


LEAVES_CTE = """
leaves AS (
  SELECT * FROM nodes n
  ANTI JOIN nodes c ON c.tree IS NOT DISTINCT FROM n.tree AND c.parent_path = n.path
)"""

POD_TREES = build_with_clause(build_tree_ctes("pod_uid"))
APP_TREES = build_with_clause(build_tree_ctes("app"))
SWEPT_TREES = build_with_clause(
    build_tree_ctes(
        "struct_pack(setting_id, app)",
        "docs, tree_settings",
        "theta1, theta2, theta3, theta4, theta5, max_levels",
    )
)

PARSED = f"""{APP_TREES},
parsed AS MATERIALIZED (
  SELECT docs.*, is_matched, variables, if(is_matched, template, '?') AS template
  FROM placed JOIN docs USING (log_id)
),
slots AS (
  SELECT * EXCLUDE (variables), generate_subscripts(variables, 1)::INT AS slot_no,
         unnest(variables) AS slot_value
  FROM parsed WHERE is_matched
)"""

# Matches the lines in ``later`` against ``nodes``. ``later`` needs ``tree`` and ``tokens`` columns.
TREE_MATCH_CTES = """
hits AS (
  SELECT log_id, n.tree, ts, tokens, path, depth
  FROM later JOIN nodes n ON n.tree IS NOT DISTINCT FROM later.tree AND depth = 0
  UNION ALL
  SELECT log_id, n.tree, ts, tokens, n.path, n.depth
  FROM hits h JOIN nodes n ON n.tree IS NOT DISTINCT FROM h.tree AND n.parent_path = h.path
  WHERE CASE n.kind WHEN 'variable' THEN h.depth <= len(tokens)
                    WHEN 'end' THEN h.depth = len(tokens)
                    ELSE n.token = tokens[n.depth] END
),
verdicts AS MATERIALIZED (
  SELECT later.*, path,
         CASE WHEN path IS NULL THEN 'no_tree'
              WHEN depth = least(11, len(tokens) + 1) THEN 'matched'
              ELSE 'mismatch' END AS status,
         if(status = 'mismatch', depth + 1, NULL) AS fail_depth,
         if(status = 'mismatch', coalesce(tokens[depth + 1], '*'), NULL) AS fail_token
  FROM later
  LEFT JOIN (SELECT log_id, arg_max(path, depth) AS path, max(depth) AS depth FROM hits GROUP BY 1)
    USING (log_id)
)"""

_AFTER_FIRST_WEEK = f"""
later AS MATERIALIZED (
  SELECT *, app AS tree, {tokens()} AS tokens FROM docs
  WHERE message IS NOT NULL AND (ts IS NULL OR ts >= '{SECOND_WEEK_START}')
)"""

MATCH_RESULTS = build_with_clause(
    build_tree_ctes("app", f"(FROM docs WHERE ts < '{SECOND_WEEK_START}')"),
    _AFTER_FIRST_WEEK,
    TREE_MATCH_CTES,
)

EXPORT_CTES = r"""
export_lines AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
  FROM log_exports
),
decoded AS MATERIALIZED (
  SELECT file_name, line_no, body, doc,
         try_cast(regexp_extract(doc -> 'log_id', '^-?[0-9]+$') AS BIGINT) AS log_id,
         try_cast(regexp_extract(doc -> 'doc_version', '^-?[0-9]+$') AS BIGINT) AS doc_version,
         try_cast(regexp_replace(doc ->> 'ts', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS ts,
         doc ->> 'index_name' AS index_name,
         doc ->> '$.kubernetes.pod.uid' AS pod_uid,
         doc ->> '$.kubernetes.labels.app' AS app,
         doc ->> 'message' AS message
  FROM export_lines
),
newest AS (
  SELECT log_id, coalesce(doc_version, 1) AS doc_version, ts, index_name, pod_uid, message
  FROM decoded WHERE log_id IS NOT NULL AND message IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY log_id
    ORDER BY coalesce(decoded.doc_version, 1) DESC, message DESC, pod_uid DESC NULLS LAST,
             index_name DESC NULLS LAST, ts DESC NULLS LAST)
)"""
