"""Registry of built-in log queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loggrove.analysis import (
    comparison,
    decisions,
    dependencies,
    evaluation,
    incidents,
    inventory,
    mismatches,
    sessions,
    templates,
    variables,
    workflows,
)
from loggrove.jobs import (
    archive,
    exports,
    merging,
    report,
    requests,
    resumable,
    stored_trees,
    trees,
)
from loggrove.models import classifiers, unsupervised
from loggrove.streaming import ingest, monitors, relearning

_MODULES = (
    *(
        inventory,
        exports,
        trees,
        stored_trees,
        requests,
        resumable,
        merging,
        report,
        archive,
    ),
    *(
        decisions,
        templates,
        variables,
        mismatches,
        workflows,
        comparison,
        incidents,
        evaluation,
    ),
    *(sessions, dependencies, classifiers, unsupervised, ingest, monitors, relearning),
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
