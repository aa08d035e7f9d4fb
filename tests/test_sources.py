from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader

from loggrove import ExportSource, FileSource, SearchIndexSource, Selection, StoredTable
from loggrove.dataset import SCHEMAS
from loggrove.session import get_checkpoint_root, session_conf
from loggrove.sources.exports import parse_export_lines, write_json_lines
from loggrove.sources.tables import VERSION_POINTER_FILE, BatchDirectories
from tests.helpers import create_df, rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_documents_round_trip_through_file_formats(
    spark, small_dir, tmp_path, file_format
):
    docs = spark.read.parquet(f"{small_dir}/log_docs.parquet")
    path = str(tmp_path / "docs")
    docs.write.save(path, file_format)
    selection = Selection("filebeat-*/", "kubernetes.labels.app", "edge-gateway")
    actual = FileSource(path, file_format, schema=SCHEMAS["log_docs"]).read(
        spark, selection
    )
    expected = docs.filter(
        "index_name LIKE 'filebeat-%' AND kubernetes.labels.app = 'edge-gateway'"
    )
    assert (
        rows(actual, "log_id", "ts", "message")
        == rows(expected, "log_id", "ts", "message")
        != []
    )


def test_null_match_value_selects_no_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/log_docs.parquet")
    assert Selection(match_field="kubernetes.pod.uid").apply(docs).isEmpty()


def test_search_index_source_pushes_selection_down_to_connector(spark):
    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield json.dumps(self.options), {"_index": "filebeat-1"}

    class Echo(DataSource):
        """Stub connector that returns a single document containing the options it received."""

        def schema(self):
            return "message string, search_metadata map<string, string>"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    # The host and credentials are dummy values.
    source = SearchIndexSource(
        "search.example", 9243, "reader", "not-a-secret", format="Echo"
    )
    doc = source.read(
        spark, Selection("filebeat-*/", "kubernetes.pod.uid", 'p"1')
    ).first()
    options = json.loads(doc.message)
    assert doc.index_name == "filebeat-1"
    assert json.loads(options["es.query"]) == {
        "query": {"match": {"kubernetes.pod.uid": 'p"1'}}
    }
    assert options.items() >= {
        ("es.nodes", "search.example"),
        ("es.port", "9243"),
        ("es.nodes.wan.only", "true"),
        ("es.net.http.auth.user", "reader"),
        ("es.net.http.auth.pass", "not-a-secret"),
        ("es.resource", "filebeat-*"),
    }
    assert "not-a-secret" not in repr(source)
    assert "es.net.http.auth.user" not in SearchIndexSource("host").reader_options(
        Selection()
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    body = (
        '{"log_id": 1, "log_id": 2, "doc_version": {"a": 1, "a": 2}, "ts": "2025-03-03T01:00:00Z",'
        ' "kubernetes": {"pod": [{"uid": "no"}], "labels": {"app": "x"}}, "message": 1e999}'
    )
    doc = parse_export_lines(create_df(spark, [(body,)], "body string")).first()
    assert (doc.verdict, doc.log_id, doc.doc_version) == ("ok", 2, None)
    assert doc.ts == datetime(2025, 3, 3, 1)
    assert doc.kubernetes.labels.app == "x"


def test_multiline_body_is_written_as_single_line(spark, tmp_path):
    bodies = [
        ('{"log_id": 1,\n"message": "a"}',),
        ('{"log_id": 2, "message": "a\nb"}',),
    ]
    write_json_lines(create_df(spark, bodies, "body string"), str(tmp_path / "lines"))
    assert rows(ExportSource(str(tmp_path / "lines")).read(spark), "log_id") == [(1,)]


def test_export_source_reads_columnar_format(spark, tmp_path):
    create_df(spark, [(1, "a")], "log_id bigint, message string").write.orc(
        str(tmp_path / "dump")
    )
    docs = ExportSource(str(tmp_path / "dump"), "orc").read(spark)
    assert rows(docs) == [(1, None, None, None, None, "a")]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, limits):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 301)))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        numbered = rows(
            ExportSource(str(tmp_path)).numbered_lines(spark), "line_no", "body"
        )
    assert numbered == sorted([(number, str(number)) for number in range(1, 301)] * 2)


def test_previous_table_version_stays_readable_after_publish(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.publish(
        create_df(spark, [("", 1), (None, 2)], KEY_VALUE_SCHEMA)
    )
    assert rows(table.publish(create_df(spark, [], KEY_VALUE_SCHEMA))) == []
    assert rows(previous_df) == [(None, 2), ("", 1)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert (table.version(), rows(table.read())) == (0, [(0,), (1,)])


def test_batch_writes_are_idempotent(spark, tmp_path):
    batches = BatchDirectories(spark, str(tmp_path))
    for value, batch_id in enumerate((0, 1, 1)):
        batches.write(spark.range(value, value + 1), batch_id)
    assert rows(batches.read()) == [(0,), (1,)]
    assert (batches.latest(), rows(batches.read(1))) == (1, [(1,)])


def test_version_pointer_supports_external_readers_and_tolerates_truncation(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    (version_dir,) = (tmp_path / VERSION_POINTER_FILE).read_text().split()
    assert pq.read_table(tmp_path / version_dir)["id"].to_pylist() == [0, 1]

    (tmp_path / VERSION_POINTER_FILE).write_text(version_dir[:9])
    assert rows(table.read()) == [(0,), (1,)]


def test_read_parts_scans_only_requested_partitions_of_committed_batches(
    spark, tmp_path
):
    batches = BatchDirectories(spark, str(tmp_path))
    schema = spark.range(0).schema
    last_digit = col("id") % 10
    batch_dirs = [
        batches.write(spark.range(10 * n, 10 * n + 3), n, last_digit) for n in range(4)
    ]
    Path(batch_dirs[1], "_SUCCESS").unlink()
    result = batches.read_parts([0, 2, 7], schema, before=3)
    assert rows(result) == [(0,), (2,), (20,), (22,)] and len(result.inputFiles()) == 4
    assert rows(batches.read_parts([7], schema, before=3)) == []


def test_read_last_parts_returns_latest_committed_version_of_each_partition(
    spark, tmp_path
):
    batches = BatchDirectories(spark, str(tmp_path))
    last_digit = col("id") % 10
    ranges = [(0, 3), (10, 12), (20, 23), (30, 33)]
    batch_dirs = [
        batches.write(spark.range(*bounds), n, last_digit)
        for n, bounds in enumerate(ranges)
    ]
    Path(batch_dirs[2], "_SUCCESS").unlink()
    assert rows(batches.read_last_parts([1, 2, 7], before=3)) == [(2,), (11,)]
    assert batches.read_last_parts([7], before=3) is None
    assert batches.read_last_parts([], before=3) is None


def test_input_cannot_spoof_end_of_line_sentinel(spark):
    bodies = [
        '{"log_id":1,"message":"x","_end_of_line":false}',
        '{"log_id":2,"message":"x"},{"_end_of_line":true}] junk',
        '{"log_id":3,"message":"x","ts":"20250303T100000Z"}',
        '{"log_id":4,"message":"x","ts":"20250303T1130+0130"}',
    ]
    parsed = parse_export_lines(create_df(spark, zip(bodies), "body string"))
    assert rows(parsed, "log_id", "verdict", "ts") == [
        (None, "malformed", None),
        (1, "ok", None),
        (3, "ok", datetime(2025, 3, 3, 10)),
        (4, "ok", datetime(2025, 3, 3, 10)),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_cluster_session({}))
