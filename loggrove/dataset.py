"""Input table schemas and shared parameters for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from loggrove.operators.learning import TreeLearner
from loggrove.sources.documents import ORIGIN_SCHEMA

LOG_DOCS_SCHEMA = (
    "log_id bigint, ts timestamp_ntz, ingested_at timestamp_ntz, index_name string,"
    f" kubernetes {ORIGIN_SCHEMA}, log_stream string, log_offset bigint, message string"
)
LOG_EXPORTS_SCHEMA = "file_name string, line_no bigint, body string"
PODS_SCHEMA = (
    "pod_uid string, pod_name string, pod_namespace string, app string, image_tag string,"
    " node_name string, created_at timestamp_ntz, ended_at timestamp_ntz"
)
LINE_LABELS_SCHEMA = "log_id bigint, event_name string, category string, is_anomaly int"
POD_LABELS_SCHEMA = "pod_uid string, failed int"
TREE_REQUESTS_SCHEMA = (
    "request_id bigint, index_pattern string, match_field string, match_value string"
)
TREE_SETTINGS_SCHEMA = (
    "setting_id bigint, theta1 double, theta2 double, theta3 double, theta4 double,"
    " theta5 double, max_levels int"
)
INCIDENT_REVIEWS_SCHEMA = "log_id bigint, reviewed_at timestamp_ntz"
SCHEMAS = {
    "log_docs": LOG_DOCS_SCHEMA,
    "log_exports": LOG_EXPORTS_SCHEMA,
    "pods": PODS_SCHEMA,
    "line_labels": LINE_LABELS_SCHEMA,
    "pod_labels": POD_LABELS_SCHEMA,
    "tree_requests": TREE_REQUESTS_SCHEMA,
    "tree_settings": TREE_SETTINGS_SCHEMA,
    "incident_docs": LOG_DOCS_SCHEMA,
    "incident_reviews": INCIDENT_REVIEWS_SCHEMA,
}

WATCHED_POD_UID = "7c1e5a90-3b6d-4f28-a4c7-0d92e8b1f635"
CONTAINER_INDEX_PATTERN = "filebeat-*"
SECOND_WEEK_START = datetime(2025, 3, 10)
LAST_DAY_START = datetime(2025, 3, 16)

PER_POD_LEARNER = TreeLearner(by=("pod_uid",))
PER_APP_LEARNER = TreeLearner(by=("app",))
