"""The command line: slice, describe, search, keep a store, ingest files, or run a query."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cubeyard import (
    Store,
    build_session,
    describe_cubes,
    queries,
    search_cubes,
    slice_cube,
)
from cubeyard.jobs.cubes import restore_cubes, withdraw_cubes
from cubeyard.jobs.descriptions import publish_descriptions
from cubeyard.jobs.downloads import ingest_replies, load_reply_files
from cubeyard.jobs.title_index import TitleIndex, build_title_index
from cubeyard.operators.pages import search_hits
from cubeyard.plans.staging import new_staging_path
from cubeyard.sources import files
from cubeyard.sources.published import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, or publish it under ``--output`` if given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.by_name().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = _run_query(spark, args)
    except (LookupError, ValueError) as exc:
        parser.error(str(exc))
    if args.output:
        publish(result, f"{args.output}/result")
    else:
        result.show(args.rows, truncate=False, vertical=args.command == "describe")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store.open(spark, args.data_dir)
    if args.command == "slice":
        return slice_cube(store, path=args.path)
    if args.command == "describe":
        return describe_cubes(store, args.tables or None)
    if args.command == "search":
        index = TitleIndex.open(spark, args.data_dir)
        search = (
            index.search if index.exists() else partial(search_cubes, store.catalog)
        )
        return search(args.terms)
    if args.command == "index":
        titles_df = build_title_index(store.catalog, args.data_dir).titles.read()
        return titles_df.selectExpr("count(*) AS n_titles")
    if args.command == "withdraw":
        matched_df = store.catalog.filter(store.catalog.table_id.isin(args.tables))
        withdraw_cubes(spark, args.tables, args.data_dir)
        return matched_df.select("table_id", "title")
    if args.command == "restore":
        restore_cubes(spark, args.tables, args.data_dir, version=args.version)
        restored_store = Store.open(spark, args.data_dir).only(*args.tables)
        return restored_store.catalog.select("table_id", "title")
    if args.command == "ingest":
        return _run_ingest(store, args)
    query = queries.by_name()[args.query]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.data_dir, args.output)
    return query(spark, args.data_dir)


def _run_ingest(store: Store, args: argparse.Namespace) -> DataFrame:
    spark = store.spark
    kind = args.kind
    input_dir = args.data_dir
    output_dir = args.output or new_staging_path(spark, kind)
    if kind == "replies" and args.manifest:
        return load_reply_files(
            input_dir, files.read_manifest(spark, args.manifest), output_dir
        )
    if kind == "replies":
        replies = files.read_reply_files(
            spark, input_dir, args.table, not args.no_header
        )
        return ingest_replies(replies, output_dir, "table_id")
    if kind == "descriptions":
        return publish_descriptions(
            files.read_page_files(spark, input_dir), store, output_dir
        )
    return search_hits(files.read_search_files(spark, input_dir))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="the folder with the store's tables or the saved files"
    )
    common.add_argument(
        "--output", help="publish the result, and a job's tables, in this folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="cubeyard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")
    command = commands.add_parser(
        "slice", parents=[common], help="answer one saved path"
    )
    command.add_argument("path", help="such as /t/101/n3/all/p/last%%203/c1/all")
    command = commands.add_parser("describe", parents=[common], help="describe cubes")
    command.add_argument(
        "tables", nargs="*", type=int, help="table ids; none for all cubes"
    )
    command = commands.add_parser(
        "search", parents=[common], help="find cubes by their titles"
    )
    command.add_argument("terms", nargs="+")
    commands.add_parser(
        "index", parents=[common], help="index the titles, in the store's folder"
    )
    command = commands.add_parser(
        "withdraw", parents=[common], help="take cubes out of the store"
    )
    command.add_argument("tables", nargs="+", type=int, help="table ids")
    command = commands.add_parser(
        "restore", parents=[common], help="put cubes back as they were"
    )
    command.add_argument("tables", nargs="+", type=int, help="table ids")
    command.add_argument(
        "--version", type=int, required=True, help="the commit to go back to"
    )
    command = commands.add_parser(
        "ingest", parents=[common], help="read a folder of saved files"
    )
    command.add_argument("kind", choices=["replies", "descriptions", "searches"])
    command.add_argument(
        "--manifest", help="CSV of file_name,table_id,has_header for the replies"
    )
    command.add_argument(
        "--table", type=int, help="without a manifest: the table of all replies"
    )
    command.add_argument(
        "--no-header", action="store_true", help="the replies have no header"
    )
    command = commands.add_parser(
        "run", parents=[common], help="run a ready-made query"
    )
    command.add_argument("query", choices=queries.by_name(), metavar="query")
    return parser
