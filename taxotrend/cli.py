"""The command line: one subcommand per job. Paths may be on any file system that Spark reaches."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taxotrend import schemas
from taxotrend.core import files
from taxotrend.operators.validation import validate
from taxotrend.plans import (
    data_folder,
    detect,
    incremental,
    ingest,
    preview,
    publish,
    staged_run,
)
from taxotrend.queries.catalogue import discover_queries
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.session import build_session
from taxotrend.sources.exports import Dialect, stream_export_lines
from taxotrend.sources.headings import read_headings
from taxotrend.sources.tables import stream_parquet
from taxotrend.sources.versioned import VersionedTable
from taxotrend.sources.warehouse import Warehouse
from taxotrend.streaming import deliveries, totals
from taxotrend.streaming.exports import start_export_ingest
from taxotrend.streaming.runner import await_all

CODECS = ("snappy", "gzip", "lz4", "zstd", "none")

_SCORING_RULES = {rule.variant: rule for rule in (BY_HOUSE, POOLED)}
_FEED_STREAMS = {
    "facts": deliveries.start_fact_store,
    "quality": deliveries.start_quality_report,
    "transfers": deliveries.start_transfers,
    "frequent_codes": deliveries.start_frequent_codes,
    "daily": totals.start_daily_totals,
    "alerts": totals.start_alerts,
    "running_baselines": totals.start_running_baselines,
    "leading_themes": totals.start_leading_themes,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("taxotrend").setLevel(logging.INFO)
    try:
        return args.handler(spark or build_session(), args) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        SparkRuntimeException,
        ValueError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports: validated facts, rejected lines, daily totals and a report."""
    _print_json(
        ingest.ingest(
            _get_warehouse(spark, args), args.exports, args.headings, args.dialect
        )
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Replace just the validated table and the rejected lines by those of CSV files."""
    ingest.load_exports(_get_warehouse(spark, args), args.exports, args.dialect)


def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the daily totals from the validated table, or from an archive that stays in place."""
    warehouse = _get_warehouse(spark, args)
    if args.archive:
        ingest.store_daily(warehouse, _read_archive(spark, args))
    else:
        ingest.build_daily(warehouse)


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Score the daily totals, and store the scores, their summary and the run's figures."""
    source = _get_warehouse(spark, args)
    target = replace(source, root=args.output or source.root)
    _print_json(detect.detect_anomalies(source, _get_scoring_rule(args), target))


def _run(spark: SparkSession, args: Arguments) -> None:
    """Go from CSV exports to the summary, resuming after the last complete stage."""
    done = staged_run.run_stages(
        _get_warehouse(spark, args),
        args.exports,
        _get_scoring_rule(args),
        args.stage,
        args.dialect,
    )
    print(f"Stages run: {', '.join(done) or 'none'}")


def _baselines(spark: SparkSession, args: Arguments) -> None:
    """Store the baselines of both variants for later scoring."""
    detect.store_baselines(_get_warehouse(spark, args))


def _hierarchy(spark: SparkSession, args: Arguments) -> None:
    """Merge an edition of the headings into the lookup, and publish its tree and labels."""
    warehouse = _get_warehouse(spark, args)
    headings = read_headings(spark, args.headings)
    changes = incremental.merge_edition(warehouse, headings)
    publish.publish_hierarchy(warehouse, headings)
    publish.publish_labels(warehouse, headings)
    changes.groupBy("status").count().orderBy("status").show()


def _charts(spark: SparkSession, args: Arguments) -> None:
    """Publish the chart series and the monthly, quarterly and yearly totals."""
    warehouse = _get_warehouse(spark, args)
    publish.publish_series(
        warehouse, incremental.read_current_facts(warehouse, _read_archive(spark, args))
    )
    publish.publish_periods(warehouse, detect.read_levels(warehouse))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Copy the daily totals and a variant's scores out as one plain Parquet table per level."""
    names = publish.export_levels(
        _get_warehouse(spark, args), args.output, _SCORING_RULES[args.variant]
    )
    print("\n".join(names))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the front end's whole data folder from a Parquet table of facts and the headings."""
    facts = _read_parquet(spark, args.facts, schemas.FACTS_SCHEMA)
    headings = read_headings(spark, args.headings)
    data_folder.publish_folder(
        facts, headings, args.warehouse, _get_scoring_rule(args), args.compression
    )
    data_folder.compute_table_stats(spark, args.warehouse).orderBy("table_name").show()


def _catalogue(spark: SparkSession, args: Arguments) -> None:
    """Store the catalogue of source documents."""
    warehouse = _get_warehouse(spark, args)
    facts = incremental.read_current_facts(warehouse, _read_archive(spark, args))
    publish.publish_catalogue(warehouse, facts)


def _manifest(spark: SparkSession, args: Arguments) -> int:
    """Publish the manifest of the daily tables. Fails if one of them is missing."""
    manifest = publish.publish_manifest(_get_warehouse(spark, args))
    _print_json(manifest)
    return 1 if manifest["missing_tables"] else 0


def _update(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections and deliveries, and refresh totals, baselines, scores and summaries."""
    warehouse = _get_warehouse(spark, args)
    if args.corrections:
        log = _read_parquet(spark, args.corrections, schemas.CORRECTIONS_SCHEMA)
        if args.archive:
            incremental.correct_totals(warehouse, _read_archive(spark, args), log)
        else:
            incremental.merge_corrections(warehouse, log)
    if args.feed:
        incremental.append_feed(
            warehouse, _read_parquet(spark, args.feed, schemas.FEED_SCHEMA)
        )
    incremental.refresh(warehouse)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current from a folder of exports, feed files or correction files."""
    await_all(_start_streams(spark, args))


def _start_streams(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    warehouse = _get_warehouse(spark, args)
    files.require(spark, args.input, "Input")
    if args.job == "exports":
        return start_export_ingest(
            stream_export_lines(spark, args.input), warehouse, args.interval
        )
    start = _FEED_STREAMS.get(args.job)
    schema = schemas.FEED_SCHEMA
    if args.job == "corrections":
        start = deliveries.start_latest_corrections
        schema = schemas.CORRECTIONS_SCHEMA
    if args.job == "quality":
        if not args.headings:
            raise ValueError("the quality job needs --headings")
        start = partial(start, headings=read_headings(spark, args.headings))
    return [start(stream_parquet(spark, args.input, schema), warehouse, args.interval)]


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold a table's changes into plain Parquet at its own path, and print where the rows lie."""
    table = VersionedTable.open(spark, args.path)
    if args.keep_history:
        table.compact()
    else:
        table.flatten()
    _print_json({"snapshot": table.folders()[0]})


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Show the size, columns, first rows and statistics of a stored table."""
    table = preview.open_table(spark, args.path)
    print(f"Stored bytes: {files.stored_bytes(spark, args.path):,}")
    for title, section in preview.preview(table, args.rows, args.order).items():
        print(title)
        section.show(max(args.rows, len(table.columns)), truncate=50)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=50)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taxotrend", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(handler=handler)
        return subparser

    def job(handler: Callable) -> argparse.ArgumentParser:
        subparser = command(handler)
        subparser.add_argument(
            "warehouse", help="folder of the stored tables and documents"
        )
        subparser.add_argument("--compression", choices=CODECS, default=CODECS[0])
        return subparser

    def scoring_job(handler: Callable) -> argparse.ArgumentParser:
        subparser = job(handler)
        subparser.add_argument(
            "--variant", choices=_SCORING_RULES, default=BY_HOUSE.variant
        )
        subparser.add_argument(
            "--min-observations", type=int, help="default: 10, or 2 if pooled"
        )
        subparser.add_argument("--threshold", type=float, default=BY_HOUSE.z_threshold)
        return subparser

    exports_help = "CSV file of facts, or a folder of them"
    headings_help = "CSV file of headings"
    archive_help = (
        "Parquet table of facts, used in place of the warehouse's validated table"
    )

    def with_exports(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument("--exports", required=True, help=exports_help)
        subparser.add_argument(
            "--by-header",
            dest="dialect",
            action="store_const",
            const=Dialect.BY_HEADER,
            default=Dialect.LINES,
            help="let each file's header name its columns, and quoted fields span lines",
        )
        return subparser

    with_exports(job(_ingest)).add_argument(
        "--headings", required=True, help=headings_help
    )
    with_exports(job(_load))

    job(_rollup).add_argument("--archive", help=archive_help)
    scoring_job(_detect).add_argument(
        "--output", help="another folder for scores and summary"
    )

    options = with_exports(scoring_job(_run))
    options.add_argument(
        "--stage", choices=staged_run.STAGES, help="run just this stage"
    )

    job(_baselines)
    job(_hierarchy).add_argument("--headings", required=True, help=headings_help)
    job(_charts).add_argument("--archive", help=archive_help)
    job(_catalogue).add_argument("--archive", help=archive_help)
    job(_manifest)

    options = scoring_job(_publish)
    options.add_argument("--facts", required=True, help="Parquet table of facts")
    options.add_argument("--headings", required=True, help=headings_help)

    options = job(_export)
    options.add_argument(
        "--output", required=True, help="folder in which the tables are replaced"
    )
    options.add_argument("--variant", choices=_SCORING_RULES, default=BY_HOUSE.variant)

    options = job(_update)
    options.add_argument("--archive", help=archive_help)
    options.add_argument("--corrections", help="Parquet table: the log of corrections")
    options.add_argument("--feed", help="Parquet table: newly delivered facts")

    options = job(_stream)
    options.add_argument("job", choices=["exports", "corrections", *_FEED_STREAMS])
    options.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    options.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    options.add_argument("--headings", help=f"{headings_help}, for the quality job")

    options = command(_compact)
    options.add_argument("path", help="warehouse table")
    options.add_argument(
        "--keep-history",
        action="store_true",
        help="retain earlier versions, for tables not yet refreshed",
    )

    options = command(_preview)
    options.add_argument("path", help="warehouse table, or any Parquet file or folder")
    options.add_argument("--rows", type=int, default=10)
    options.add_argument(
        "--order", nargs="+", default=(), help="columns to order the rows by"
    )

    options = command(_query)
    queries = discover_queries()
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    options.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    options.add_argument("data_dir", help="folder of the input tables")
    options.add_argument("--rows", type=int, default=20, help="rows to show")
    options.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )
    return parser


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.compression)


def _read_archive(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        validate(_read_parquet(spark, args.archive, schemas.FACTS_SCHEMA))
        if args.archive
        else None
    )


def _get_scoring_rule(args: Arguments) -> ScoringRule:
    rule = replace(_SCORING_RULES[args.variant], z_threshold=args.threshold)
    if args.min_observations is None:
        return rule
    return replace(rule, min_observations=args.min_observations)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    files.require(spark, path, "Input")
    return spark.read.schema(schema).parquet(path)


def _print_json(document: dict) -> None:
    print(json.dumps(document, indent=2, ensure_ascii=False))
