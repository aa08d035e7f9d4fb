"""DuckDB reference queries that compute the expected analysis results for the tests."""

from loggrove.dataset import SECOND_WEEK_START, WATCHED_POD_UID
from loggrove.dataset_sql import (
    APP_TREES,
    LEAVES_CTE,
    PARSED,
    POD_TREES,
    STRIPPED_MESSAGE,
    SWEPT_TREES,
    MATCH_RESULTS,
    build_tree_ctes,
    build_with_clause,
    settings,
    tokens,
)

_LOG_ORDER_BY = "ORDER BY ts, log_offset NULLS FIRST, log_id"

_WEEKLY_TREES = build_tree_ctes(
    f"struct_pack(app, is_new := ts >= '{SECOND_WEEK_START}')",
    "(FROM docs WHERE ts IS NOT NULL)",
)

TREE_DRIFT = f"""{build_with_clause(_WEEKLY_TREES)},
shares AS (
  SELECT tree.app, tree.is_new, path, line_count,
         line_count / max(line_count) OVER (PARTITION BY tree) AS share
  FROM nodes
)
SELECT coalesce(o.app, n.app) AS app, coalesce(o.path, n.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
            ELSE 'kept' END AS drift,
       o.line_count AS old_count, n.line_count AS new_count,
       o.share AS old_share, n.share AS new_share
FROM (FROM shares WHERE NOT is_new) o
FULL JOIN (FROM shares WHERE is_new) n ON o.app IS NOT DISTINCT FROM n.app AND o.path = n.path
"""

_RELEASE_LINES = """
released AS (
  SELECT pods.app, image_tag, log_id, message FROM docs JOIN pods USING (pod_uid)
  WHERE pods.app IS NOT NULL AND image_tag IS NOT NULL AND message IS NOT NULL
)"""

_RELEASE_TREES = build_with_clause(
    _RELEASE_LINES,
    build_tree_ctes("struct_pack(app, image_tag)", "released"),
    LEAVES_CTE,
)

RELEASE_TEMPLATE_CHANGES = f"""{_RELEASE_TREES},
upgrades AS (
  SELECT app, image_tag,
         lag(image_tag) OVER (PARTITION BY app ORDER BY min(created_at), image_tag) AS previous_tag
  FROM pods SEMI JOIN released USING (app, image_tag) GROUP BY app, image_tag
)
SELECT app, image_tag, previous_tag, path,
       if(tree.image_tag = image_tag, 'added', 'removed') AS drift, line_count
FROM upgrades JOIN leaves ON tree.app = app AND tree.image_tag IN (image_tag, previous_tag)
WHERE previous_tag IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY app, image_tag, path) = 1
"""

_OVERLAPS = """
overlap AS (
  SELECT a.app AS app_a, b.app AS app_b, len(list_intersect(a.items, b.items)) AS n_shared,
         n_shared / (len(a.items) + len(b.items) - n_shared) AS similarity
  FROM item_sets a JOIN item_sets b ON a.app <> b.app
)"""

SIMILAR_APP_PARSERS = f"""{APP_TREES},
item_sets AS (
  SELECT tree AS app, list(DISTINCT token) AS items FROM nodes WHERE kind = 'literal' GROUP BY ALL
), {_OVERLAPS}
FROM overlap WHERE app_a < app_b AND similarity >= 0.5
"""

APP_FORMAT_FAMILIES = f"""{APP_TREES}, {LEAVES_CTE},
item_sets AS (
  SELECT tree AS app, list(path) AS items FROM leaves WHERE contains(path, '/=') GROUP BY ALL
), {_OVERLAPS},
relatives AS (
  SELECT tree AS app, tree AS other FROM nodes WHERE depth = 0 AND tree IS NOT NULL
  UNION
  SELECT app, app_b FROM relatives JOIN overlap ON app_a = other AND similarity >= 0.4
)
SELECT app, min(other) AS family, count(*) AS family_size FROM relatives GROUP BY app
"""

DEVIANT_REPLICAS = f"""{PARSED},
counts AS (
  SELECT app, pod_uid, template, count(*) AS n FROM parsed
  WHERE app IS NOT NULL AND pod_uid IS NOT NULL GROUP BY ALL
),
mixes AS (
  SELECT app, pod_uid, coalesce(n, 0) AS own, pooled - own AS peers,
         sum(own) OVER pod AS n_lines, sum(peers) OVER pod AS n_peer_lines
  FROM (SELECT DISTINCT app, pod_uid FROM counts)
  JOIN (SELECT app, template, sum(n) AS pooled FROM counts GROUP BY ALL) USING (app)
  LEFT JOIN counts USING (app, pod_uid, template)
  WINDOW pod AS (PARTITION BY app, pod_uid)
)
SELECT app, pod_uid, n_lines::BIGINT AS n_lines, n_peer_lines::BIGINT AS n_peer_lines,
       sum(abs(own / n_lines - peers / n_peer_lines)) / 2 AS distance,
       count(*) FILTER (peers = 0) AS n_own_templates
FROM mixes WHERE n_peer_lines > 0 GROUP BY ALL
"""

TEMPLATE_SPIKES = f"""{PARSED},
counts AS (
  SELECT app, template, date_trunc('hour', ts) AS hour_start, count(*) AS n_lines
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
),
baselines AS (
  SELECT *, list_resize(coalesce(list(n_lines) OVER day_before, []), 24, 0) AS past,
         24 * n_lines - list_sum(past) AS excess,
         list_sum([24 * n * n FOR n IN past]) - list_sum(past) * list_sum(past) AS spread
  FROM counts
  WINDOW day_before AS (PARTITION BY app, template ORDER BY hour_start
                        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT app, template, hour_start, n_lines, list_avg(past) AS baseline_mean,
       list_stddev_pop(past) AS baseline_sd
FROM baselines
WHERE n_lines >= 5 AND excess > 0 AND excess * excess > 9 * spread
  AND hour_start >= (SELECT min(hour_start) FROM counts) + INTERVAL 24 HOURS
"""

VANISHED_TEMPLATES = f"""{PARSED},
times AS (
  SELECT DISTINCT app, template, ts, max(ts) OVER (PARTITION BY app) AS app_last_ts
  FROM parsed WHERE ts IS NOT NULL
),
gaps AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY app, template ORDER BY ts)) AS gap
  FROM times WHERE template <> '?'
)
SELECT app, template, count(*) AS n_times, max(ts) AS last_ts, max(gap) AS longest_gap_us,
       epoch_us(max(app_last_ts)) - epoch_us(max(ts)) AS silence_us
FROM gaps GROUP BY ALL HAVING n_times >= 10 AND silence_us > 2 * longest_gap_us
"""

NEW_VARIABLE_VALUES = f"""{PARSED},
closed AS (
  SELECT app, template, slot_no, list(DISTINCT slot_value) AS known
  FROM slots WHERE ts < '{SECOND_WEEK_START}'
  GROUP BY ALL HAVING len(known) <= 20 AND count(*) >= 2 * len(known)
)
SELECT s.app, s.template, s.slot_no, slot_value, len(known) AS n_known, count(*) AS n_lines,
       min(ts) AS first_ts
FROM slots s JOIN closed c
  ON c.app IS NOT DISTINCT FROM s.app AND c.template = s.template AND c.slot_no = s.slot_no
WHERE ts >= '{SECOND_WEEK_START}' AND NOT list_contains(known, slot_value) GROUP BY ALL
"""

VARIABLE_TYPE_VIOLATIONS = rf"""{PARSED},
types(width, value_type, pattern) AS (
  VALUES (1, 'integer', '-?\d+'), (2, 'decimal', '-?\d+(\.\d+)?'),
         (3, 'ipv4', '(\d{{1,3}}\.){{3}}\d{{1,3}}'), (4, 'hex', '[[:xdigit:]]+')
),
settled AS (
  SELECT app, template, slot_no, value_type, pattern
  FROM slots, types WHERE ts < '{SECOND_WEEK_START}'
  GROUP BY app, template, slot_no, width, value_type, pattern
  HAVING count(*) >= 20 AND bool_and(regexp_full_match(slot_value, pattern))
  QUALIFY row_number() OVER (PARTITION BY app, template, slot_no ORDER BY width) = 1
)
SELECT log_id, s.app, template, slot_no, slot_value, value_type
FROM slots s JOIN settled USING (template, slot_no)
WHERE s.app IS NOT DISTINCT FROM settled.app AND ts >= '{SECOND_WEEK_START}'
  AND NOT regexp_full_match(slot_value, pattern)
"""

NUMERIC_VARIABLE_OUTLIERS = rf"""{PARSED},
numbers AS (
  SELECT *, try_cast(regexp_extract(slot_value, '^-?\d{{1,15}}(\.\d{{1,6}})?$')
                     AS DECIMAL(21, 6)) AS x
  FROM slots
),
quartiles AS (
  SELECT app, template, slot_no, list(x ORDER BY x)[(count(*) + 3) // 4] AS q1,
         list(x ORDER BY x)[(3 * count(*) + 3) // 4] AS q3
  FROM numbers GROUP BY ALL HAVING count(*) >= 20 AND count(x) = count(*)
)
SELECT log_id, n.slot_no, n.app, n.template, x::DOUBLE AS slot_value, q1::DOUBLE AS q1,
       q3::DOUBLE AS q3
FROM numbers n JOIN quartiles q
  ON q.app IS NOT DISTINCT FROM n.app AND q.template = n.template AND q.slot_no = n.slot_no
WHERE x < q.q1 - 3 * (q.q3 - q.q1) OR x > q.q3 + 3 * (q.q3 - q.q1)
"""

_WITH_HISTORY = f"""{PARSED},
history AS (
  SELECT *, lag(template, 2) OVER pod_log AS second_last, lag(template) OVER pod_log AS previous,
         epoch_us(ts) - epoch_us(lag(ts) OVER pod_log) AS gap_us
  FROM parsed WHERE pod_uid IS NOT NULL AND ts IS NOT NULL
  WINDOW pod_log AS (PARTITION BY app, pod_uid {_LOG_ORDER_BY})
)"""

TEMPLATE_TRANSITIONS = f"""{_WITH_HISTORY}
SELECT app, previous AS from_template, template AS to_template, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY app, previous) AS probability,
       avg(gap_us) / 1000 AS mean_gap_ms
FROM history WHERE previous IS NOT NULL GROUP BY app, previous, template
"""

UNSEEN_TEMPLATE_SEQUENCES = f"""{_WITH_HISTORY}
SELECT app, second_last AS template_1, previous AS template_2, template AS template_3,
       count(*) AS n_runs, count(DISTINCT pod_uid) AS n_pods, min(ts) AS first_ts,
       min(log_id) AS example_log_id
FROM history WHERE second_last IS NOT NULL GROUP BY app, second_last, previous, template
QUALIFY min(ts) >= '{SECOND_WEEK_START}' AND min(min(ts)) OVER (PARTITION BY app) < '{SECOND_WEEK_START}'
"""

TEMPLATE_COOCCURRENCE_RULES = f"""{PARSED},
held AS (
  SELECT *, count(*) OVER (PARTITION BY app, template) AS n_windows
  FROM (SELECT DISTINCT app, pod_uid, date_trunc('minute', ts) AS start, template
        FROM parsed WHERE is_matched AND pod_uid IS NOT NULL AND ts IS NOT NULL)
)
SELECT a.app, a.template AS if_template, b.template AS then_template, a.n_windows,
       count(*) AS n_both, count(*) / a.n_windows AS confidence,
       a.n_windows - count(*) AS n_violations
FROM held a JOIN held b USING (pod_uid, start)
WHERE a.app IS NOT DISTINCT FROM b.app AND a.template <> b.template
GROUP BY 1, 2, 3, 4 HAVING n_both >= 5 AND 10 * n_both >= 9 * a.n_windows
"""

MISMATCH_CONTEXT = f"""{PARSED},
ordered AS (SELECT *, pod_uid IS NOT NULL AND ts IS NOT NULL AS has_place FROM parsed)
SELECT log_id, pod_uid, message,
       coalesce(list(message) OVER (pod_log ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), [])
         AS lines_before,
       coalesce(list(message) OVER (pod_log ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING), [])
         AS lines_after
FROM ordered WHERE has_place
WINDOW pod_log AS (PARTITION BY pod_uid {_LOG_ORDER_BY})
QUALIFY NOT is_matched
UNION ALL
SELECT log_id, pod_uid, message, [], [] FROM ordered WHERE NOT has_place AND NOT is_matched
"""

REQUEST_TRACES = f"""{PARSED}
SELECT request_token, count(*) AS n_lines, count(*) FILTER (NOT is_matched) AS n_unmatched,
       list_sort(list_distinct(list(app))) AS apps,
       list(template ORDER BY ts NULLS LAST, log_id) AS templates,
       min(ts) AS first_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us
FROM (SELECT *, unnest(list_distinct({tokens()})) AS request_token FROM parsed)
WHERE regexp_full_match(request_token, 'req-[0-9a-f]{{12}}') GROUP BY request_token
"""

NEXT_TOKEN_COUNTS = (
    f"{POD_TREES} SELECT tree AS pod_uid, path, token, depth, n_votes FROM votes"
)

PATH_FREQUENCY = f"""{POD_TREES}
SELECT tree AS pod_uid, path, token, depth, n_votes, pf, is_frequent FROM votes
"""

FREQUENT_TOKENS = f"""{POD_TREES}
SELECT tree AS pod_uid, path, token, depth, n_votes, pf FROM votes WHERE is_frequent
"""

BRANCH_STATISTICS = f"""{POD_TREES}
SELECT tree AS pod_uid, path, line_count, sum(n_votes)::BIGINT AS n_votes,
       coalesce(list(token ORDER BY token) FILTER (is_frequent), []) AS frequent_tokens,
       sum(if(is_frequent, n_votes, 0)) / line_count AS frequent_mass,
       sum(if(is_frequent, 0, n_votes)) / line_count AS rare_mass
FROM votes GROUP BY tree, path, line_count
"""

ACTIVE_LINES_PER_LEVEL = f"""{POD_TREES}
SELECT tree AS pod_uid, depth + 1 AS depth, count(*) AS n_entering,
       count(*) FILTER (vote = '/$') AS n_finished,
       count(*) FILTER (vote <> '/$' AND is_last) AS n_pruned,
       count(*) FILTER (vote <> '/$' AND NOT is_last) AS n_continuing
FROM visits WHERE vote IS NOT NULL GROUP BY ALL
"""

ROUTE_LINES = f"""{POD_TREES}
SELECT log_id, depth, tokens[depth] AS token, path, (len(tokens) - depth)::INT AS tokens_left
FROM visits WHERE depth BETWEEN 1 AND len(tokens)
"""

PRUNE_RARE_LINES = f"""{POD_TREES}
SELECT log_id, tree AS pod_uid, path, depth + 1 AS depth, voted_token AS token,
       count(*) OVER (PARTITION BY tree, path, vote) / line_count AS pf
FROM visits WHERE is_last AND vote IS NOT NULL
"""

DROP_FINISHED_LINES = f"""{POD_TREES}
SELECT log_id, visits.tree AS pod_uid, template AS path, depth + 1 AS depth, is_matched
FROM visits JOIN placed USING (log_id) WHERE vote = '/$'
"""

VARIABLE_NODES = f"""{POD_TREES}
SELECT n.tree AS pod_uid, n.path,
       CASE count(*) FILTER (is_frequent) WHEN 0 THEN 'none_frequent' WHEN 1 THEN 'weak_single'
                                          ELSE 'weak_branch' END AS reason,
       n.line_count, sum(if(vote = '/$', n_votes, 0))::BIGINT AS n_end_votes,
       count(*) FILTER (vote <> '/$') AS n_values
FROM nodes n JOIN votes v ON v.tree IS NOT DISTINCT FROM n.tree AND v.path = n.parent_path
WHERE kind = 'variable' GROUP BY n.tree, n.path, n.line_count
"""

FIXED_NODES = f"""{POD_TREES},
only_children AS (FROM nodes QUALIFY count(*) OVER (PARTITION BY tree, parent_path) = 1)
SELECT n.tree AS pod_uid, n.path, n.token, n.line_count, n.pf,
       sum(if(v.path || vote = n.path, 0, n_votes))::BIGINT AS n_dropped
FROM only_children n JOIN votes v ON v.tree IS NOT DISTINCT FROM n.tree AND v.path = n.parent_path
WHERE kind IN ('literal', 'end') GROUP BY ALL
"""

BRANCH_NODES = f"""{POD_TREES}
SELECT n.tree AS pod_uid, n.path, n.token, n.line_count, n.pf,
       (count(*) OVER siblings)::INT AS n_branches,
       sum(n.line_count) OVER siblings / p.line_count AS branch_mass
FROM nodes n JOIN nodes p ON p.tree IS NOT DISTINCT FROM n.tree AND p.path = n.parent_path
WINDOW siblings AS (PARTITION BY n.tree, n.parent_path)
QUALIFY n_branches > 1
"""

END_OF_LINE_NODES = f"""{build_with_clause(build_tree_ctes("pod_uid", parameters=settings(theta4=0.6, theta5=0.4)))}
SELECT tree AS pod_uid, path, line_count, pf, is_optional, is_end FROM nodes WHERE kind = 'end'
"""

DEPTH_LIMITED_TREE = f"""{build_with_clause(build_tree_ctes("pod_uid", parameters=settings(max_levels=4)))}
SELECT tree AS pod_uid, path, depth, line_count,
       count(*) FILTER (depth = 4 AND len(tokens) > 4) AS n_cut
FROM visits GROUP BY ALL
"""

SUBTREE_LOSSES = f"""{APP_TREES}, {LEAVES_CTE},
losses AS (
  SELECT v.tree, v.path, v.depth, bool_or(l.path IS NOT NULL) AS is_leaf,
         count(*) FILTER (is_last AND vote IS NOT NULL) AS n_lost
  FROM visits v LEFT JOIN leaves l ON l.tree IS NOT DISTINCT FROM v.tree AND l.path = v.path
  GROUP BY ALL
)
SELECT n.tree AS app, n.path, count(*) AS n_nodes, count(*) FILTER (is_leaf) AS n_leaves,
       max(below.depth - n.depth) AS height, sum(n_lost)::BIGINT AS n_dropped
FROM nodes n JOIN losses below
  ON below.tree IS NOT DISTINCT FROM n.tree AND starts_with(below.path || '/', n.path || '/')
GROUP BY ALL
"""

INDEX_PATTERN_SCAN = f"""{build_with_clause()}
SELECT index_name, count(*) AS n_docs, count(DISTINCT pod_uid) AS n_pods,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM docs WHERE starts_with(index_name, 'filebeat-') GROUP BY ALL
"""

FIELD_MATCH_FILTER = f"""{build_with_clause()}
SELECT log_id, ts, index_name, message FROM docs WHERE pod_uid = '{WATCHED_POD_UID}'
"""

ROOT_LINE_COUNT = f"""{build_with_clause()}
SELECT pod_uid, count(log_id) AS n_docs, count(log_id) - count(message) AS n_missing,
       count(message) AS line_count, count(pod_name) > 0 AS is_listed
FROM docs FULL JOIN pods USING (pod_uid) GROUP BY ALL
"""

MESSAGE_PROJECT = "SELECT log_id, message FROM log_docs WHERE message IS NOT NULL"

STRIP_IGNORED_CHARS = f"""
SELECT log_id, {STRIPPED_MESSAGE} AS stripped, (length(message) - length(stripped))::INT AS n_deleted
FROM log_docs WHERE message IS NOT NULL
"""

TOKENIZE_MESSAGES = f"""
SELECT log_id, {STRIPPED_MESSAGE} AS stripped, {tokens()} AS tokens, len(tokens)::INT AS n_tokens
FROM log_docs WHERE message IS NOT NULL
"""

NEXT_TOKEN = f"""
SELECT log_id, depth::INT AS depth, coalesce(tokens[depth], '*') AS token,
       greatest(n_tokens - depth, 0)::INT AS tokens_left
FROM (SELECT *, unnest(range(1, least(n_tokens + 2, 12))) AS depth FROM ({TOKENIZE_MESSAGES}))
"""

ASSEMBLE_MULTILINE_EVENTS = rf"""{build_with_clause()},
kept AS (
  SELECT pod_uid, ts, log_offset, message, min(log_id) AS log_id
  FROM docs WHERE message IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(pod_uid IS NOT NULL AND regexp_matches(message, '^[ \t]')
                     AND ts <= lag(ts) OVER pod_log + INTERVAL 1 SECOND, false) AS continues,
         row_number() OVER pod_log AS line_no
  FROM kept
  WINDOW pod_log AS (PARTITION BY pod_uid ORDER BY ts, log_offset NULLS FIRST, log_id)
),
numbered AS (
  SELECT *, count_if(NOT continues) OVER (PARTITION BY pod_uid ORDER BY line_no) AS event_no
  FROM marked
)
SELECT arg_min(log_id, line_no) AS log_id, pod_uid, min(ts) AS ts, count(*) AS n_lines,
       string_agg(message, chr(10) ORDER BY line_no) AS message
FROM numbered GROUP BY pod_uid, event_no
"""

TUNE_THRESHOLDS = f"""{SWEPT_TREES},
labelled AS MATERIALIZED (
  SELECT tree.app, tree.setting_id, log_id % 5 = 0 AS is_test, log_id, event_name,
         if(is_matched, template, log_id::VARCHAR) AS line_group
  FROM placed JOIN line_labels USING (log_id) WHERE event_name IS NOT NULL
),
pairs AS (
  SELECT a.app, setting_id, is_test,
         (a.log_id < b.log_id AND a.line_group = b.line_group)::INT AS same_group,
         (a.log_id < b.log_id AND a.event_name = b.event_name)::INT AS same_event
  FROM labelled a JOIN labelled b USING (setting_id, is_test) WHERE a.app IS NOT DISTINCT FROM b.app
),
scores AS (
  SELECT app, setting_id, is_test,
         2 * sum(same_group * same_event) / greatest(sum(same_group + same_event), 1) AS f1
  FROM pairs GROUP BY ALL
)
SELECT train.app, train.setting_id, train.f1 AS train_f1, coalesce(test.f1, 0) AS test_f1
FROM (FROM scores WHERE NOT is_test) train
LEFT JOIN (FROM scores WHERE is_test) test
  ON test.app IS NOT DISTINCT FROM train.app AND test.setting_id = train.setting_id
QUALIFY row_number() OVER (PARTITION BY train.app ORDER BY train.f1 DESC, train.setting_id) = 1
"""

PARSE_LOGS = f"{APP_TREES} SELECT log_id, tree AS app, template, is_matched, variables FROM placed"

TEMPLATE_CATALOG = f"""{PARSED},
patterns AS (
  SELECT log_id,
         coalesce(string_agg(if(kind = 'variable', '<*>', tokens[depth]), ' ' ORDER BY depth)
                  FILTER (kind IN ('variable', 'literal')), '') AS pattern
  FROM visits GROUP BY log_id
)
SELECT app, template, pattern, count(*) AS n_lines, count(*) / any_value(app_lines) AS share,
       count(DISTINCT pod_uid) AS n_pods, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(message, log_id) AS example
FROM (SELECT *, count(*) OVER (PARTITION BY app) AS app_lines FROM parsed)
JOIN patterns USING (log_id)
WHERE is_matched GROUP BY ALL
"""

TEMPLATE_HOURLY_COUNTS = f"""{PARSED}
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY app, pod_uid, hour_start) AS share
FROM (SELECT app, pod_uid, date_trunc('hour', ts) AS hour_start, template, count(*) AS n_lines
      FROM parsed GROUP BY ALL)
"""

MATCH_NEW_LINES = f"""{MATCH_RESULTS}
SELECT log_id, app, status, path, fail_depth, fail_token FROM verdicts
"""

IDENTIFY_LINE_SOURCES = f"""{APP_TREES},
orphans AS (
  SELECT log_id, {tokens()} AS tokens FROM docs WHERE app IS NULL AND message IS NOT NULL
),
walks AS (
  SELECT log_id, tokens, tree, path, depth, line_count, 0 AS n_words
  FROM orphans, nodes WHERE tree IS NOT NULL AND depth = 0
  UNION ALL
  SELECT log_id, tokens, n.tree, n.path, n.depth, n.line_count,
         n_words + (n.kind = 'literal' AND n.token <> '')::INT
  FROM walks w JOIN nodes n ON n.tree = w.tree AND n.parent_path = w.path
  WHERE CASE n.kind WHEN 'variable' THEN w.depth <= len(tokens)
                    WHEN 'end' THEN w.depth = len(tokens)
                    ELSE n.token = tokens[n.depth] END
),
fits AS (FROM walks WHERE depth = least(11, len(tokens) + 1) AND n_words > 0)
SELECT log_id, count(tree) AS n_candidates,
       first(tree ORDER BY n_words DESC, line_count DESC, tree) AS likely_app,
       first(path ORDER BY n_words DESC, line_count DESC, tree) AS template
FROM orphans LEFT JOIN fits USING (log_id) GROUP BY log_id
"""

MISMATCH_SUMMARY = f"""{MATCH_RESULTS},
forks AS (SELECT tree, parent_path, list(token ORDER BY token) AS words FROM nodes GROUP BY ALL)
SELECT app, path, fail_token, coalesce(words, []) AS expected, count(*) AS n_lines,
       count(DISTINCT pod_uid) AS n_pods, min(ts) AS first_ts, min(log_id) AS example_log_id
FROM verdicts LEFT JOIN forks ON forks.tree IS NOT DISTINCT FROM app AND parent_path = path
WHERE status = 'mismatch' GROUP BY ALL
"""

PARSE_COVERAGE_ROLLUP = f"""{MATCH_RESULTS}
SELECT ['app_day', 'app', 'day', 'all'][grouping(app, log_day) + 1] AS grain, app, log_day,
       count(*) AS n_lines, count(*) FILTER (status = 'matched') AS n_matched,
       count(*) FILTER (status = 'mismatch') AS n_mismatched,
       count(*) FILTER (status = 'no_tree') AS n_no_tree, n_matched / n_lines AS coverage
FROM (SELECT *, ingested_at::DATE AS log_day FROM verdicts)
GROUP BY CUBE (app, log_day) HAVING n_lines > 0
"""

PARSER_GROUPING_ACCURACY = f"""{PARSED},
labelled AS MATERIALIZED (
  SELECT log_id, app, template, is_matched, event_name
  FROM parsed JOIN line_labels USING (log_id) WHERE event_name IS NOT NULL
),
pairs AS (
  SELECT a.app, a.log_id = b.log_id AS is_self,
         NOT is_self AND a.is_matched AND a.template = b.template AS same_template,
         NOT is_self AND a.event_name = b.event_name AS same_event
  FROM labelled a JOIN labelled b ON a.app IS NOT DISTINCT FROM b.app AND a.log_id <= b.log_id
)
SELECT app, count(*) FILTER (is_self) AS n_labelled,
       count(*) FILTER (same_template) AS template_pairs,
       count(*) FILTER (same_event) AS event_pairs,
       count(*) FILTER (same_template AND same_event) AS agreeing_pairs,
       2 * agreeing_pairs / greatest(template_pairs + event_pairs, 1) AS f1
FROM pairs GROUP BY app
"""

VARIABLE_TYPE_PROFILE = rf"""{PARSED}
SELECT app, template, slot_no,
       CASE WHEN bool_and(regexp_full_match(slot_value, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(slot_value, '-?\d+(\.\d+)?')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(slot_value, '(\d{{1,3}}\.){{3}}\d{{1,3}}')) THEN 'ipv4'
            WHEN bool_and(regexp_full_match(slot_value, '[[:xdigit:]]+')) THEN 'hex'
            ELSE 'text' END AS value_type,
       count(*) AS n_values, count(DISTINCT slot_value) AS n_distinct,
       min(length(slot_value))::INT AS min_length, max(length(slot_value))::INT AS max_length
FROM slots GROUP BY ALL
"""

VARIABLE_TOP_VALUES = f"""{PARSED}
SELECT app, template, slot_no,
       (row_number() OVER (slot ORDER BY n_lines DESC, slot_value))::INT AS value_rank,
       slot_value, n_lines, n_lines / sum(n_lines) OVER slot AS share
FROM (SELECT app, template, slot_no, slot_value, count(*) AS n_lines FROM slots GROUP BY ALL)
WINDOW slot AS (PARTITION BY app, template, slot_no)
QUALIFY value_rank <= 5
"""

DISCOVER_SESSIONS = f"""{PARSED},
uses AS MATERIALIZED (
  SELECT app, template, slot_no, (pod_uid, slot_value) AS value, log_id,
         count(DISTINCT value) OVER slot AS n_distinct
  FROM slots WHERE app IS NOT NULL AND pod_uid IS NOT NULL
  WINDOW slot AS (PARTITION BY app, template, slot_no)
  QUALIFY n_distinct >= 10 AND 5 * n_distinct >= 4 * count(*) OVER slot
),
joined AS MATERIALIZED (
  SELECT a.log_id, b.log_id AS other
  FROM uses a JOIN uses b ON a.app = b.app AND a.value = b.value AND a.template <> b.template
  QUALIFY least(a.n_distinct, b.n_distinct) < 2 * count(DISTINCT a.value)
    OVER (PARTITION BY a.app, a.template, a.slot_no, b.template, b.slot_no)
),
reached(log_id, origin) AS (
  SELECT log_id, log_id FROM joined
  UNION
  SELECT other, origin FROM reached JOIN joined USING (log_id) WHERE origin < other
),
sessions AS MATERIALIZED (
  SELECT session_id, app, pod_uid, count(*) AS n_lines,
         list_sort(list(DISTINCT template)) AS templates
  FROM (SELECT log_id, min(origin) AS session_id FROM reached GROUP BY 1) JOIN parsed USING (log_id)
  GROUP BY ALL
),
kinds AS (SELECT app, templates, count(*) AS n_alike FROM sessions GROUP BY ALL)
SELECT sessions.*, own.n_alike,
       sum(other.n_alike) - own.n_alike >= 10 * own.n_alike AS is_incomplete
FROM sessions JOIN kinds own USING (app, templates)
JOIN kinds other ON other.app = own.app AND list_has_all(other.templates, own.templates)
GROUP BY session_id, sessions.app, pod_uid, n_lines, sessions.templates, own.n_alike
"""

APP_DEPENDENCY_MAP = f"""
WITH RECURSIVE lines AS MATERIALIZED (
  FROM (SELECT *, kubernetes.labels.app AS app, unnest({tokens()}) AS request FROM incident_docs)
  WHERE app IS NOT NULL AND ts IS NOT NULL AND regexp_full_match(request, 'req-[0-9a-f]{{12}}')
),
failures AS (SELECT DISTINCT request, app FROM lines WHERE log_stream = 'stderr'),
firsts AS (
  FROM lines ANTI JOIN failures USING (request)
  QUALIFY row_number() OVER (PARTITION BY request, app ORDER BY ts, log_id) = 1
),
steps AS MATERIALIZED (
  SELECT app, depends_on, count(*) AS n
  FROM (SELECT app, lead(app) OVER (PARTITION BY request ORDER BY ts, log_id) AS depends_on
        FROM firsts)
  WHERE depends_on IS NOT NULL GROUP BY ALL
),
calls AS MATERIALIZED (
  SELECT there.* FROM steps there
  LEFT JOIN steps back ON back.app = there.depends_on AND back.depends_on = there.app
  WHERE there.n > coalesce(back.n, 0)
),
rings AS (
  SELECT app, list(depends_on) AS ring, [app] AS inside, 1 AS n_hops FROM calls GROUP BY app
  UNION ALL
  SELECT last.app, list(DISTINCT depends_on), seen, n_hops + 1
  FROM (SELECT app, unnest(ring) AS via, inside || ring AS seen, n_hops FROM rings) last
  JOIN calls ON calls.app = via AND NOT list_contains(seen, depends_on)
  GROUP BY last.app, seen, n_hops
),
together AS (
  SELECT a.app, b.app AS depends_on, count(*) AS n
  FROM failures a JOIN failures b USING (request) GROUP BY ALL
)
SELECT app, depends_on, n_hops, coalesce(steps.n, 0) AS n_direct,
       coalesce(together.n, 0) AS n_failed_together
FROM (SELECT app, unnest(ring) AS depends_on, n_hops FROM rings)
LEFT JOIN steps USING (app, depends_on) LEFT JOIN together USING (app, depends_on)
"""
