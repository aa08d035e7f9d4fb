"""Learn parser trees from logs on Spark, and use them to parse, profile and monitor the logs."""

from loggrove.functions.tokens import ISO_TIMESTAMP, Tokenizer
from loggrove.jobs.report import level_report
from loggrove.jobs.stored_trees import read_trees, write_trees
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import match_lines
from loggrove.operators.parsing import parse_lines
from loggrove.session import create_session
from loggrove.settings import TreeSettings
from loggrove.sources.documents import FileSource, Selection, with_origin
from loggrove.sources.exports import ExportSource
from loggrove.sources.search_index import SearchIndexSource
from loggrove.sources.tables import StoredTable

__all__ = [
    "ISO_TIMESTAMP",
    "ExportSource",
    "FileSource",
    "SearchIndexSource",
    "Selection",
    "StoredTable",
    "Tokenizer",
    "TreeLearner",
    "TreeSettings",
    "create_session",
    "level_report",
    "match_lines",
    "parse_lines",
    "read_trees",
    "with_origin",
    "write_trees",
]
