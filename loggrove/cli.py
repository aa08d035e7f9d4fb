"""Learn parser trees from logs on Spark, and use them to parse and check the logs."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loggrove.catalog import QUERIES
from loggrove.functions.tokens import Tokenizer
from loggrove.jobs.exports import learn_from_exports, validate_lines
from loggrove.jobs.report import Source, write_selection_report
from loggrove.jobs.stored_trees import read_trees, write_trees
from loggrove.operators.learning import TreeLearner
from loggrove.operators.matching import match_lines
from loggrove.operators.parsing import parse_lines
from loggrove.session import create_session
from loggrove.settings import TreeSettings
from loggrove.sources.documents import FileSource, Selection
from loggrove.sources.exports import ExportSource
from loggrove.sources.search_index import SearchIndexSource
from loggrove.sources.tables import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_arg_parser().parse_args(argv)
    args.run(args)


def _run_report(args: argparse.Namespace) -> None:
    """Learn one tree from the selected documents, write its report as text and print it."""
    spark = create_session(args.master)
    report = write_selection_report(
        spark, _build_source(args), _build_selection(args), args.output, _learner(args)
    )
    for row in report.orderBy("node_id").select("report_line").toLocalIterator():
        print(row.report_line)


def _run_learn(args: argparse.Namespace) -> None:
    """Learn one tree per group and write the node table."""
    learner = _learner(args)
    write_trees(learner.nodes(_load_documents(args)), learner, args.output)


def _run_parse(args: argparse.Namespace) -> None:
    """Learn trees and write each line's template and variable values."""
    parsed = parse_lines(
        _load_documents(args), _learner(args), [*args.keep, "variables"]
    )
    StoredTable(parsed.sparkSession, args.output).replace(parsed)


def _run_match(args: argparse.Namespace) -> None:
    """Match lines against stored trees, using the tokenizer that the trees were learned with."""
    docs = _load_documents(args)
    nodes, learner = read_trees(docs.sparkSession, args.trees)
    match_results = match_lines(docs, nodes, learner, args.keep)
    StoredTable(docs.sparkSession, args.output).replace(match_results)


def _run_validate_exports(args: argparse.Namespace) -> None:
    """Validate export files and split their lines into clean and quarantine directories."""
    lines = ExportSource(args.source).numbered_lines(create_session(args.master))
    summary = validate_lines(lines, args.output, args.strict)
    StoredTable(lines.sparkSession, f"{args.output}/summary").replace(summary)


def _run_learn_exports(args: argparse.Namespace) -> None:
    """Quarantine invalid export lines, learn per-pod trees and write their reports."""
    spark = create_session(args.master)
    learn_from_exports(
        spark, args.source, args.index_pattern, args.output, _learner(args)
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory; write its result or show its first rows."""
    result = QUERIES[args.name](create_session(args.master), args.data_dir)
    if args.output:
        StoredTable(result.sparkSession, args.output).replace(result)
    else:
        result.show(truncate=60)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {query.__doc__}")


def _build_source(args: argparse.Namespace) -> Source:
    options = dict(args.option)
    if args.format == "elasticsearch":
        password = os.environ[args.password_env] if args.password_env else None
        return SearchIndexSource(
            args.source, args.port, args.user, password, options=options
        )
    if args.format == "export":
        return ExportSource(args.source, options=options)
    return FileSource(args.source, args.format, options, args.schema)


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(args.index_pattern, *(args.match or ()))


def _load_documents(args: argparse.Namespace) -> DataFrame:
    docs = _build_source(args).read(create_session(args.master), _build_selection(args))
    return docs.withColumns({name: col(field) for name, field in args.by})


def _learner(args: argparse.Namespace) -> TreeLearner:
    def get_kwargs(config_class: type) -> dict:
        return {field.name: getattr(args, field.name) for field in fields(config_class)}

    settings = TreeSettings(**get_kwargs(TreeSettings))
    tokenizer = Tokenizer(**get_kwargs(Tokenizer))
    return TreeLearner([name for name, _ in args.by], settings, tokenizer, args.strict)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_source_arguments(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("source")
    group.add_argument("source", help="a path, or the nodes of a search cluster")
    group.add_argument(
        "--format",
        default="parquet",
        help="a Spark file format, 'export' or 'elasticsearch'",
    )
    group.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    group.add_argument("--schema", help="the schema of the files, in DDL")
    group.add_argument("--port", type=int, default=9200)
    group.add_argument("--user")
    group.add_argument(
        "--password-env", help="the environment variable that holds the password"
    )
    group.add_argument("--index-pattern", default="*")
    group.add_argument("--match", type=_parse_key_value, metavar="FIELD=VALUE")


def _add_learner_arguments(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("learning")
    for field in (*fields(TreeSettings), *fields(Tokenizer)):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=str if field.default is None else type(field.default),
            default=field.default,
            help="default: %(default)r",
        )
    group.add_argument(
        "--strict", action="store_true", help="fail on a missing message"
    )


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loggrove", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, by=[])
        return command

    report = add_command("report", _run_report)
    learn = add_command("learn", _run_learn)
    parse = add_command("parse", _run_parse)
    match = add_command("match", _run_match)
    for command in (report, learn, parse, match):
        _add_source_arguments(command)
    for command in (report, learn, parse):
        _add_learner_arguments(command)
    for command in (learn, parse, match):
        command.add_argument(
            "--by",
            type=_parse_key_value,
            action="append",
            metavar="NAME=FIELD",
            help="one tree per value of this field; can be repeated",
        )
    for command in (parse, match):
        command.add_argument(
            "--keep", nargs="*", default=["log_id"], help="columns to carry along"
        )
    match.add_argument("--trees", required=True, help="the output folder of 'learn'")

    validate = add_command("validate-exports", _run_validate_exports)
    validate.add_argument(
        "--strict", action="store_true", help="fail if any line is bad"
    )
    learn_exports = add_command("learn-exports", _run_learn_exports)
    learn_exports.add_argument("--index-pattern", default="*")
    learn_exports.set_defaults(by=[("pod_uid", "pod_uid")])
    _add_learner_arguments(learn_exports)
    for command in (validate, learn_exports):
        command.add_argument("source", help="a folder of JSON-lines files")
    for command in (report, learn, parse, match, validate, learn_exports):
        command.add_argument("--output", required=True, help="the folder to write to")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output")
    add_command("list", _list_queries)
    return parser
