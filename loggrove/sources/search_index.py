"""Read log documents from a live Elasticsearch cluster.

Uses the public ``elasticsearch-spark`` connector, which runs one task per index shard. A connector
build matching Spark's Scala version must be on the session's classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loggrove.session import materialize_as_table
from loggrove.sources.documents import Selection

_METADATA_COLUMN = "search_metadata"


@dataclass(frozen=True)
class SearchIndexSource:
    """Connection settings and credentials for an Elasticsearch cluster.

    Attributes:
        wan_only: Connect only to ``nodes``. Required behind a load balancer or in the cloud.
        options: Additional connector options, which override the generated ones.
    """

    nodes: str
    port: int = 9200
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    wan_only: bool = True
    format: str = "org.elasticsearch.spark.sql"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, selection: Selection) -> dict[str, str]:
        """Build connector options that push ``selection`` down to the cluster."""
        options = {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.nodes.wan.only": str(self.wan_only).lower(),
            "es.net.http.auth.user": self.user,
            "es.net.http.auth.pass": self.password,
            "es.resource": selection.index_pattern.removesuffix("/"),
            "es.query": json.dumps({"query": _build_match_query(selection)}),
            "es.read.metadata": "true",
            "es.read.metadata.field": _METADATA_COLUMN,
            "es.field.read.empty.as.null": "false",
            **self.options,
        }
        return {key: value for key, value in options.items() if value is not None}

    def read(
        self, spark: SparkSession, selection: Selection = Selection()
    ) -> DataFrame:
        """Read the matching documents, adding the source ``index_name`` to each.

        Field matching follows the index mapping, so it is exact for keyword fields.
        A live index keeps changing, so it is read once into a snapshot on shared storage.
        """
        docs = (
            spark.read.format(self.format)
            .options(**self.reader_options(selection))
            .load()
        )
        with_index_name = docs.withColumn(
            "index_name", col(_METADATA_COLUMN)["_index"]
        ).drop(_METADATA_COLUMN)
        return materialize_as_table(with_index_name)


def _build_match_query(selection: Selection) -> dict:
    if selection.match_field is None:
        return {"match_all": {}}
    if selection.match_value is None:
        return {"match_none": {}}
    return {"match": {selection.match_field: selection.match_value}}
