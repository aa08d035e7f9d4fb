from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loggrove import ExportSource, TreeLearner, match_lines
from loggrove.session import materialize, session_conf
from loggrove.sources.tables import BatchDirectories
from loggrove.streaming.base import AppendJob, replay_documents
from loggrove.streaming.ingest import (
    ExportIngestJob,
    LineDeduplicationJob,
    stream_dedupe_lines,
)
from loggrove.streaming.monitors import (
    MismatchAlertJob,
    MismatchBurstJob,
    MismatchRateJob,
)
from loggrove.streaming.relearning import DailyRelearningJob, TreeRefreshJob
from tests.helpers import (
    DOCS_SCHEMA,
    START_TIME,
    create_docs_df,
    rows,
    sql,
    capture_materialized_dfs,
    write_exports,
)

PER_APP_LEARNER = TreeLearner(["app"])


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after a batch's output is written but before its checkpoint commit."""
    last_commit = max(
        (job_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def list_batch_files(job_dir: Path, table: str, batch: int | str = "") -> list[Path]:
    return list(job_dir.glob(f"{table}/v*{batch}-*/**/part-*"))


@contextmanager
def temporarily_corrupt_files(files: list[Path]) -> Iterator[None]:
    """Overwrite files with zeros to verify that a job does not read them, then restore them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, data in original_contents.items():
        file.write_bytes(bytes(len(data)))
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append an input batch and run a new job instance on the same checkpoint until caught up."""
    n_sent = 0

    def run_batch(make_job, lines, crash=False, return_result=True):
        nonlocal n_sent
        input_dir = str(tmp_path / "inbox")
        create_docs_df(spark, lines, n_sent).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        n_sent += len(lines)
        job = make_job(
            spark.readStream.schema(DOCS_SCHEMA).parquet(input_dir), str(tmp_path)
        )
        job.catch_up()
        if crash:
            delete_last_commit(tmp_path)
            job.catch_up()
        return job.result() if return_result else None

    return run_batch


@pytest.fixture(scope="module")
def monitor(spark):
    """Build monitor job factories that match input against a tree trained only on ``ok``."""
    nodes_df = materialize(PER_APP_LEARNER.nodes(create_docs_df(spark, ["ok"])))

    def make_job_factory(job_cls):
        keep_columns = ["log_id", "pod_uid", "ts"]
        return lambda docs_df, job_dir: job_cls(
            match_lines(docs_df, nodes_df, PER_APP_LEARNER, keep_columns), job_dir
        )

    return make_job_factory


def make_line_at_minute(minute: float, message: str | None = "bad") -> dict:
    return {"ts": START_TIME + timedelta(minutes=minute), "message": message}


def make_line_on_day(day: int, message: str, app: str | None = "shop") -> dict:
    return {"ingested_at": datetime(2025, 3, day), "message": message, "app": app}


@pytest.mark.parametrize("forget_after", [None, "3 days"])
def test_deduplicates_across_batches_and_crashes(deliver, forget_after):
    make_job = partial(LineDeduplicationJob, forget_after=forget_after)
    lines = [
        make_line_at_minute(0),
        make_line_at_minute(0, None),
        make_line_at_minute(0, ""),
        make_line_at_minute(0, "null"),
        {"ts": None},
        make_line_at_minute(1 / 60e6),
    ]
    deliver(make_job, lines[:3] * 2)
    assert len(rows(deliver(make_job, lines, crash=True))) == len(lines)


def test_stream_dedupe_lines_keeps_one_row_per_key(spark, data_dir):
    statement = (
        "SELECT kubernetes.pod.uid, ts, log_offset, message, log_id FROM log_docs"
    )
    input_rows = set(rows(sql(data_dir, statement)))
    deduped_rows = rows(stream_dedupe_lines(spark, data_dir))
    assert set(deduped_rows) < input_rows
    assert (
        len(deduped_rows)
        == len({line[:4] for line in deduped_rows})
        == len({line[:4] for line in input_rows})
    )


def test_alerts_are_emitted_exactly_once(deliver, monitor):
    deliver(monitor(MismatchAlertJob), ["ok", "bad"])
    alerts_df = deliver(
        monitor(MismatchAlertJob), [{"app": "new", "message": "ok"}], crash=True
    )
    assert rows(alerts_df, "log_id", "status") == [(1, "mismatch"), (2, "no_tree")]


def test_late_line_is_counted_in_its_event_time_windows(deliver, monitor):
    deliver(
        monitor(MismatchRateJob),
        [
            make_line_at_minute(0, "ok"),
            make_line_at_minute(100_000),
            {"ts": None, "message": "bad"},
        ],
    )
    rates_df = deliver(monitor(MismatchRateJob), [make_line_at_minute(15)], crash=True)
    counts = [
        row[1:] for row in rows(rates_df, "window_start", "n_lines", "n_mismatched")
    ]
    assert counts == [(1, 0), (2, 1), (2, 1), (2, 1)] + [(1, 1)] * 5


def test_watermark_closes_old_windows_but_retains_their_results(deliver, monitor):
    make_job = monitor(partial(MismatchRateJob, max_delay="1 day"))
    deliver(make_job, [make_line_at_minute(0), make_line_at_minute(100_000)])
    rates_df = deliver(make_job, [make_line_at_minute(0), make_line_at_minute(100_000)])
    assert [n for _, n in rows(rates_df, "window_start", "n_lines")] == [1] * 4 + [
        2
    ] * 4


def test_late_line_merges_two_bursts(deliver, monitor):
    initial_df = deliver(
        monitor(MismatchBurstJob),
        [make_line_at_minute(minute) for minute in (0, 1, 2, 12, 13, 14, 19.1)],
    )
    assert rows(initial_df, "n_lines") == [(3,), (3,)]
    merged_df = deliver(
        monitor(MismatchBurstJob),
        [make_line_at_minute(7), make_line_at_minute(1)],
        crash=True,
    )
    assert rows(merged_df) == [
        ("p", START_TIME, START_TIME + timedelta(minutes=14), 8, 0)
    ]


def test_trees_are_published_after_each_batch(deliver):
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER)

    def collect_first_level(nodes_df):
        return rows(nodes_df.filter("depth = 1"), "app", "path", "line_count")

    assert collect_first_level(
        deliver(make_job, [make_line_on_day(1, "a"), make_line_on_day(1, "q", None)])
    ) == [
        (None, "/=q", 1),
        ("shop", "/=a", 1),
    ]
    updated_df = deliver(make_job, [f"u{number}" for number in range(10)], crash=True)
    assert collect_first_level(updated_df) == [(None, "/=q", 1), ("shop", "/<*>", 11)]


def test_mature_trees_update_incrementally_until_a_split_changes(
    spark, deliver, tmp_path
):
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    sent_lines = []

    def assert_matches_full_rebuild(lines, crash=False):
        sent_lines.extend(lines)
        assert rows(deliver(make_job, lines, crash)) == rows(
            PER_APP_LEARNER.nodes(create_docs_df(spark, sent_lines))
        )

    baseline_lines = [f"get u{number} ok" for number in range(40)]
    assert_matches_full_rebuild([*baseline_lines, make_line_on_day(1, "young", None)])
    assert_matches_full_rebuild(
        [
            *baseline_lines,
            "get",
            "get u1 rare",
            make_line_on_day(1, "still young", None),
        ],
        crash=True,
    )

    with temporarily_corrupt_files(list_batch_files(tmp_path, "lines")):
        assert_matches_full_rebuild(baseline_lines)
    assert_matches_full_rebuild(["get u1 rare"] * 30)


def test_history_is_read_only_for_tree_whose_split_changes(spark, deliver, tmp_path):
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    mature_apps = [f"big-{n}" for n in range(15)]
    immature_apps = [None, "", *(f"small-{n}" for n in range(15))]
    first_batch = [
        make_line_on_day(1, f"get u{n}", app) for app in mature_apps for n in range(40)
    ]
    first_batch += [make_line_on_day(1, f"{app} only", app) for app in immature_apps]
    deliver(make_job, first_batch)

    # This batch updates every tree: a split changes in one mature tree, and one immature tree
    # reaches the maturity threshold.
    second_batch = [
        make_line_on_day(2, "get u0", app) for app in mature_apps + immature_apps
    ] + [make_line_on_day(2, "put", "big-3")] * 9
    second_batch += [make_line_on_day(2, f"get u{n}", None) for n in range(18)]
    files = list_batch_files(tmp_path, "lines")
    apps_by_file = {file: set(pq.read_table(file)["app"].to_pylist()) for file in files}
    assert set().union(*apps_by_file.values()) == set(mature_apps)
    with temporarily_corrupt_files(
        [file for file, apps in apps_by_file.items() if apps != {"big-3"}]
    ):
        assert rows(deliver(make_job, second_batch)) == rows(
            PER_APP_LEARNER.nodes(create_docs_df(spark, first_batch + second_batch))
        )

    third_batch = [make_line_on_day(3, "None only", None)] * 30
    assert rows(deliver(make_job, third_batch)) == rows(
        PER_APP_LEARNER.nodes(
            create_docs_df(spark, first_batch + second_batch + third_batch)
        )
    )


def test_batch_does_not_read_or_write_counts_of_idle_trees(spark, deliver, tmp_path):
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    sent_lines = [
        make_line_on_day(1, f"get u{n}", f"app-{app}")
        for app in range(6)
        for n in range(40)
    ]
    deliver(make_job, sent_lines)

    def read_apps(file: Path) -> set[str]:
        return set(pq.read_table(file)["app"].to_pylist())

    sent_lines.append(make_line_on_day(2, "get u0", "app-2"))
    with temporarily_corrupt_files(
        [
            file
            for file in list_batch_files(tmp_path, "tallies")
            if read_apps(file) != {"app-2"}
        ]
    ):
        deliver(make_job, sent_lines[-1:], crash=True)
    assert list(map(read_apps, list_batch_files(tmp_path, "tallies", batch=1))) == [
        {"app-2"}
    ]

    # The next batch needs the stored counts from both previous batches.
    sent_lines += [
        make_line_on_day(3, "get u1", "app-2"),
        make_line_on_day(3, "get u1", "app-4"),
    ]
    with temporarily_corrupt_files(list_batch_files(tmp_path, "lines")):
        assert rows(deliver(make_job, sent_lines[-2:])) == rows(
            PER_APP_LEARNER.nodes(create_docs_df(spark, sent_lines))
        )


def test_idle_tree_counts_are_preserved_in_shared_bucket(spark, deliver, monkeypatch):
    monkeypatch.setattr("loggrove.streaming.relearning._SHELVES", 1)
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    first_batch = [
        make_line_on_day(1, f"get u{n}", app)
        for app in ("busy", "idle")
        for n in range(40)
    ]
    batches = [
        first_batch,
        *([make_line_on_day(2, "get u0", app)] for app in ("busy", "young", "idle")),
    ]
    for batch in batches:
        result_df = deliver(make_job, batch)
    assert rows(result_df) == rows(
        PER_APP_LEARNER.nodes(create_docs_df(spark, list(itertools.chain(*batches))))
    )


def test_batch_scans_counts_and_history_once(spark, deliver, monkeypatch):
    monkeypatch.setattr("loggrove.streaming.relearning._SHELVES", 1)
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    original_write = BatchDirectories.write
    first_batch = [
        make_line_on_day(1, "get", app) | {"log_id": 7}
        for app in (None, "steady", "idle")
    ] * 20
    first_batch += (
        [make_line_on_day(1, "", "")] * 19
        + [make_line_on_day(1, None, "")] * 5
        + [make_line_on_day(1, "::", "young")]
    )
    deliver(make_job, first_batch, return_result=False)

    # A split changes in the null app's tree, and the empty-string app's tree becomes mature.
    second_batch = [make_line_on_day(2, "put", None)] * 9 + [
        make_line_on_day(2, "get", app) for app in ("steady", "", "young")
    ]
    with capture_materialized_dfs() as captured_dfs:

        def capture_write(batch_dirs, df, *args):
            captured_dfs.append(df)
            return original_write(batch_dirs, df, *args)

        monkeypatch.setattr(BatchDirectories, "write", capture_write)
        result_df = deliver(make_job, second_batch)
    assert rows(result_df) == rows(
        PER_APP_LEARNER.nodes(create_docs_df(spark, first_batch + second_batch))
    )
    for table in ("tallies", "lines"):
        assert sum(f"/{table}/" in str(df.inputFiles()) for df in captured_dfs) == 1


def test_small_batch_bytes_read_do_not_scale_with_history(spark, deliver):
    def get_total_bytes_read() -> int:
        fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(statistics.getBytesRead() for statistics in fs_statistics)

    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=200)
    bytes_per_batch = []
    for n_lines in (400, 2, 4000, 2):
        ids = (uuid.uuid5(uuid.NAMESPACE_OID, str(n)) for n in itertools.count())
        lines = [
            make_line_on_day(1, f"got {next(ids)}", f"app-{n % 40}")
            for n in range(40 * n_lines)
        ]
        bytes_before = get_total_bytes_read()
        # Disable vectored reads because Hadoop's statistics do not count them.
        with session_conf(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            deliver(make_job, lines)
        bytes_per_batch.append(get_total_bytes_read() - bytes_before)
    assert bytes_per_batch[3] < 1.5 * bytes_per_batch[1] < bytes_per_batch[2] / 5


def test_small_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200)
    original_conf = spark.conf.getAll
    BatchDirectories(spark, str(tmp_path / "table")).write(df, 0, df.id % 20)
    files = list_batch_files(tmp_path, "table")
    assert len(files) == 20
    assert len({file.name.split("-")[1] for file in files}) > 1
    assert spark.conf.getAll == original_conf


def test_writes_one_file_per_partition_with_aqe_disabled(spark, tmp_path):
    df = spark.range(200, numPartitions=5)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        BatchDirectories(spark, str(tmp_path / "table")).write(df, 0, df.id % 20)
    assert len(list_batch_files(tmp_path, "table")) == 20


def test_writes_one_file_per_bucket_regardless_of_input_partitioning(spark, tmp_path):
    lines = [
        make_line_on_day(1, f"get u{n}", f"app-{app}")
        for n in range(40)
        for app in range(6)
    ]
    make_job = partial(TreeRefreshJob, learner=PER_APP_LEARNER, mature_lines=20)
    replay_documents(
        create_docs_df(spark, lines).repartition(4),
        str(tmp_path),
        make_job,
        n_batches=1,
    )
    assert (
        len(list_batch_files(tmp_path, "lines"))
        == len(list_batch_files(tmp_path, "tallies"))
        == 6
    )


def test_replayed_batch_has_one_file_per_core(spark, tmp_path):
    docs_df = create_docs_df(spark, ["ok"] * 24_000).coalesce(1)
    job = replay_documents(docs_df, str(tmp_path), AppendJob, n_batches=1)
    assert (
        len(list(tmp_path.glob("inbox/part-*")))
        == spark.sparkContext.defaultParallelism
    )
    assert rows(job.result()) == rows(docs_df)


def test_refreshes_single_tree_without_grouping_keys(spark, deliver):
    make_job = partial(TreeRefreshJob, learner=TreeLearner(), mature_lines=3)
    lines = ["a b", "a c"]
    for n_batches in (1, 2, 3):
        result_df = deliver(make_job, lines)
    assert rows(result_df) == rows(
        TreeLearner().nodes(create_docs_df(spark, lines * n_batches))
    )


def test_bursts_for_many_pods_are_computed_from_state_and_only_changes_are_written(
    deliver, monitor, tmp_path
):
    def make_lines_for_all_pods(*minutes: int) -> list[dict]:
        return [
            make_line_at_minute(minute) | {"pod_uid": f"p{n}"}
            for n in range(60)
            for minute in minutes
        ]

    deliver(monitor(MismatchBurstJob), make_lines_for_all_pods(*range(0, 1000, 10)))
    with temporarily_corrupt_files(list_batch_files(tmp_path, "changes")):
        deliver(
            monitor(MismatchBurstJob), make_lines_for_all_pods(505), return_result=False
        )
    assert (
        sum(
            len(pq.read_table(file))
            for file in list_batch_files(tmp_path, "changes", batch=1)
        )
        == 2 * 60
    )
    bursts_df = deliver(monitor(MismatchBurstJob), ["ok"])
    assert (
        rows(bursts_df, "first_ts", "n_lines")
        == [(START_TIME + timedelta(minutes=500), 3)] * 60
    )


def test_each_day_is_evaluated_against_latest_prior_tree(deliver, tmp_path):
    make_job = partial(DailyRelearningJob, learner=PER_APP_LEARNER)
    march = partial(date, 2025, 3)
    assert rows(deliver(make_job, [None])) == []
    deliver(
        make_job,
        [
            make_line_on_day(1, "a"),
            make_line_on_day(2, "z", None),
            make_line_on_day(4, "b"),
        ],
    )
    assert rows(
        deliver(
            make_job,
            [
                make_line_on_day(4, "c"),
                make_line_on_day(5, "c"),
                make_line_on_day(5, "a"),
            ],
            crash=True,
        )
    ) == [
        (None, march(2), None, 1, None),
        ("shop", march(1), None, 1, None),
        ("shop", march(4), march(1), 2, 2),
        ("shop", march(5), march(4), 2, 1),
    ]
    assert rows(
        deliver(make_job, [make_line_on_day(3, "b")]).filter("app = 'shop'").drop("app")
    ) == [
        (march(1), None, 1, None),
        (march(3), march(1), 1, 1),
        (march(4), march(3), 2, 1),
        (march(5), march(4), 2, 1),
    ]
    model_dirs = {model_dir.name for model_dir in tmp_path.glob("models/*")}
    assert model_dirs == {str(march(day)) for day in (1, 2, 3, 4)}


def test_batch_is_scanned_once_for_storage_and_once_for_evaluation(
    spark, deliver, tmp_path
):
    make_job = partial(DailyRelearningJob, learner=PER_APP_LEARNER)
    march = partial(date, 2025, 3)
    deliver(
        make_job,
        [make_line_on_day(1, "a"), make_line_on_day(1, "q", "idle")],
        return_result=False,
    )

    lines = [make_line_on_day(2, "a") | {"log_id": 7}] * 2 + [
        make_line_on_day(2, "", None),
        make_line_on_day(2, None, "mute"),
    ]
    lines += [
        make_line_on_day(4, "b"),
        make_line_on_day(4, "", None),
        {"ingested_at": None, "message": "a"},
    ]
    input_dir = str(tmp_path / "inbox")
    create_docs_df(spark, lines).coalesce(1).write.mode("append").parquet(input_dir)
    job = make_job(
        spark.readStream.schema(DOCS_SCHEMA).parquet(input_dir), str(tmp_path)
    )
    query = job.start(availableNow=True)
    query.awaitTermination()

    assert rows(job.result()) == [
        (None, march(2), None, 1, None),
        (None, march(4), march(2), 1, 0),
        ("idle", march(1), None, 1, None),
        ("shop", None, None, 1, None),
        ("shop", march(1), None, 1, None),
        ("shop", march(2), march(1), 2, 0),
        ("shop", march(4), march(2), 1, 1),
    ]
    # Spark adds a batch's rows to numInputRows each time the batch is scanned.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        lines
    )


def test_late_stale_export_does_not_overwrite_newer_version(spark, tmp_path):
    def run_ingest() -> ExportIngestJob:
        lines_df = ExportSource(str(tmp_path / "inbox")).lines(spark, streaming=True)
        job = ExportIngestJob(lines_df, str(tmp_path))
        job.catch_up()
        return job

    write_exports(tmp_path / "inbox" / "a", (1, 2, "new"), (2, 1, "old"))
    run_ingest()
    write_exports(
        tmp_path / "inbox" / "b", (1, 1, "old"), (2, 2, "new"), (None, 1, "no id")
    )
    run_ingest()
    delete_last_commit(tmp_path)
    job = run_ingest()
    assert rows(job.result(), "log_id", "message") == [(1, "new"), (2, "new")]
    assert rows(job.quarantine(), "file_name", "verdict") == [("b", "no_id")]


def test_upsert_across_many_ids_does_not_read_stored_documents(spark, tmp_path):
    ids = [number << 16 for number in range(2000)]
    write_exports(tmp_path / "inbox" / "a", *((log_id, 2, "kept") for log_id in ids))
    job = ExportIngestJob(
        ExportSource(str(tmp_path / "inbox")).lines(spark, True), str(tmp_path)
    )
    job.catch_up()

    write_exports(
        tmp_path / "inbox" / "b", *((log_id, 1, "stale") for log_id in ids[::21])
    )
    with temporarily_corrupt_files(list_batch_files(tmp_path, "changes")):
        job.catch_up()
    assert rows(job.changes.read(1), "log_id", "message") == [
        (n, "kept") for n in ids[::21]
    ]
    assert rows(job.result(), "log_id", "message") == [(n, "kept") for n in ids]
