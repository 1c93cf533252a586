"""Command-line interface: run ``python -m starmart <command>``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import JOBS
from starmart.model import STAR_TABLES, VERSIONED_TABLES
from starmart.plans import facts
from starmart.plans.migration import migrate_star
from starmart.plans.products import upsert_products
from starmart.plans.publish import QUARANTINE_TABLE, publish_star
from starmart.plans.release import release_mart
from starmart.plans.star_load import load_export_files, load_bronze_and_silver
from starmart.plans.versioned_load import load_versions
from starmart.plans.versions import validate_load_date, repair_history
from starmart.quality.integrity import build_constraint_report
from starmart.reports import catalogue, history, nutrition
from starmart.session import build_session
from starmart.sources.database import MAX_CONNECTIONS, DIALECTS, Database
from starmart.sources.mart import Mart, register_views
from starmart.sources.table import Table, output_table
from starmart.streaming import feed
from starmart.streaming.ledger import BronzeEdits
from starmart.streaming.monitoring import AnomalyAlerts, DailyQuality, EditSessions
from starmart.streaming.upkeep import DimensionMembers, GradeReport, LatestRecords

PASSWORD_ENV_VAR = "STARMART_DB_PASSWORD"

_LAYOUTS = {"star": STAR_TABLES, "versioned": VERSIONED_TABLES}
_REPORTS = {
    "top-brands": catalogue.top_brands,
    "grade-by-country": catalogue.grade_by_country,
    "top-sugars": catalogue.top_sugars,
    "leading-brands": catalogue.leading_brands,
    "brand-variety": catalogue.brand_variety,
    "cube": nutrition.dashboard_cube,
    "category-statistics": nutrition.category_statistics,
    "sugar-ranks": nutrition.sugar_ranks,
    "yearly-percentiles": nutrition.yearly_percentiles,
    "as-of": history.catalogue_on,
    "monthly-size": history.monthly_catalogue_size,
    "recipe-changes": history.recipe_changes,
}
_CONSUMERS = {
    "bronze": lambda mart: BronzeEdits(mart.spark, mart.location),
    "silver": lambda mart: LatestRecords(mart.spark, mart.location),
    "dimensions": DimensionMembers,
    "grades": lambda mart: GradeReport(mart.spark, mart.location, mart),
    "quality": lambda mart: DailyQuality(mart.spark, mart.location),
    "alerts": lambda mart: AnomalyAlerts(mart.spark, mart.location),
    "sessions": lambda mart: EditSessions(mart.spark, mart.location),
}
_ARGUMENTS = {
    "export": {
        "help": "a tab-separated file, a pattern of them, or a folder with all its subfolders"
    },
    "folder": {"help": "the mart's folder"},
    "target": {"help": "the folder to write to"},
    "mart": {"help": "the mart's folder or JDBC URL"},
    "url": {"help": f"the JDBC URL; the password is taken from ${PASSWORD_ENV_VAR}"},
    "table": {"help": "a table's folder"},
    "inbox": {"help": "the folder in which Parquet files of edits arrive"},
    "data_dir": {"help": "a folder of Parquet extracts"},
    "query": {
        "help": "a Spark SQL query on dim_product, dim_brand and the mart's other tables"
    },
    "job": {"choices": JOBS, "metavar": "job"},
    "report": {"choices": _REPORTS},
    "consumer": {"choices": _CONSUMERS},
    "dialect": {"choices": DIALECTS},
    "load_date": {
        "type": date.fromisoformat,
        "help": "the day on which new versions start, as YYYY-MM-DD",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the day to look back to, as YYYY-MM-DD",
    },
    "--year": {"type": int, "help": "redo this year only"},
    "--limit": {"type": int, "help": "the length of a top list"},
    "--layout": {
        "choices": _LAYOUTS,
        "default": "star",
        "help": "the shape of the mart",
    },
    "--reset": {"action": "store_true", "help": "drop the mart's tables first"},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a JDBC option, such as user",
    },
    "--connections": {
        "type": int,
        "default": MAX_CONNECTIONS,
        "help": "the most database connections per table",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "the most files in one batch"},
    "--location": {
        "help": "where the job keeps its tables; without it they are discarded"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> ArgumentParser:
    db_args = ["--option", "--connections"]
    output_args = ["--output", "--rows"]
    commands = {
        "load": (_load, ["export", "folder", "--reset"]),
        "load-versioned": (_load_versioned, ["export", "folder", "load_date"]),
        "publish": (_publish, ["export", "folder", "url", "--reset", *db_args]),
        "release": (_release, ["folder", "target", "--layout"]),
        "migrate": (_migrate, ["folder", "target"]),
        "upsert": (_upsert, ["inbox", "folder"]),
        "repair-versions": (_repair_versions, ["folder", *output_args]),
        "repair-facts": (_repair_facts, ["folder", *output_args]),
        "score-facts": (_score_facts, ["folder", "--year"]),
        "create": (_create, ["mart", "--layout", *db_args]),
        "check": (_check, ["mart", "--layout", *db_args]),
        "report": (
            _report,
            ["report", "mart", "--day", "--limit", *db_args, *output_args],
        ),
        "sql": (_sql, ["mart", "query", "--layout", *db_args, *output_args]),
        "stream": (
            _stream,
            [
                "consumer",
                "inbox",
                "folder",
                "--layout",
                "--interval",
                "--files-per-batch",
            ],
        ),
        "run": (_run, ["job", "data_dir", "--location", *output_args]),
        "jobs": (_jobs, []),
        "ddl": (_ddl, ["dialect", "--layout"]),
        "unused": (_unused, ["table"]),
    }
    parser = ArgumentParser(
        prog="starmart", description="Build, check and query a mart of food products."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _load(options: Namespace) -> None:
    """Load export files into a star schema: metrics, four dimensions and the product table."""
    load_export_files(_spark(), options.export, options.folder, options.reset)


def _load_versioned(options: Namespace) -> None:
    """Load export files into a versioned mart: new dimension members, product versions and facts."""
    mart = Mart(_spark(), options.folder, VERSIONED_TABLES)
    validate_load_date(mart, options.load_date)
    load_versions(mart, load_bronze_and_silver(options.export, mart), options.load_date)


def _publish(options: Namespace) -> None:
    """Load export files into a database star schema. Write Bronze, Silver, metrics and quarantine to the folder."""
    silver = load_bronze_and_silver(options.export, Mart(_spark(), options.folder))
    quarantine = output_table(_spark(), options.folder, QUARANTINE_TABLE)
    publish_star(
        silver, _build_database(options.url, options), quarantine, options.reset
    )


def _release(options: Namespace) -> None:
    """Export a mart's tables as plain Parquet folders, replacing any previous release."""
    release_mart(
        Mart(_spark(), options.folder, _LAYOUTS[options.layout]), options.target
    )


def _migrate(options: Namespace) -> None:
    """Migrate a star schema to a new versioned mart, leaving the source unchanged."""
    migrate_star(
        Mart(_spark(), options.folder), Mart(_spark(), options.target, VERSIONED_TABLES)
    )


def _upsert(options: Namespace) -> None:
    """Upsert edit files into a star schema's product table, preserving product IDs."""
    upsert_products(
        Mart(_spark(), options.folder), feed.read_edit_batch(_spark(), options.inbox)
    )


def _repair_versions(options: Namespace) -> None:
    """Repair gaps and overlaps in a versioned mart's product history, and show the versions that changed."""
    _write_or_show(
        repair_history(Mart(_spark(), options.folder, VERSIONED_TABLES)).filter(
            "changed"
        ),
        options,
    )


def _repair_facts(options: Namespace) -> None:
    """Relink facts to the product versions valid on their dates, deduplicate them and show the mislinked facts."""
    mart = Mart(_spark(), options.folder, VERSIONED_TABLES)
    mislinked_df = facts.repair_fact_links(mart)
    facts.deduplicate_facts(mart)
    _write_or_show(mislinked_df, options)


def _score_facts(options: Namespace) -> None:
    """Recompute completeness and anomaly flags for a versioned mart's facts and write them partitioned by year."""
    mart = Mart(_spark(), options.folder, VERSIONED_TABLES)
    scored_table = facts.scored_fact_table(_spark(), options.folder)
    if options.year is None:
        scored_table.replace(facts.read_scored_facts(mart))
    else:
        facts.rescore_year(mart, scored_table, options.year)


def _create(options: Namespace) -> None:
    """Create a mart's missing tables, leaving existing tables unchanged."""
    mart = _mart(options)
    created = mart.create_missing(_LAYOUTS[options.layout])
    print(f"created: {', '.join(table.name for table in created) or 'nothing'}")


def _check(options: Namespace) -> None:
    """Validate a mart against its declared constraints, and fail if any is violated."""
    tables = _LAYOUTS[options.layout]
    violations = sorted(
        build_constraint_report(_mart(options), tables)
        .filter("violating_rows > 0")
        .collect()
    )
    if violations:
        table_names = {table.extract_name: table.name for table in tables}
        lines = [
            f"{table_names[table]}.{column}: {count} rows break {kind}"
            for table, kind, column, count in violations
        ]
        raise SystemExit("\n".join(lines))
    print("all constraints hold")


def _report(options: Namespace) -> None:
    """Run a report on a mart."""
    report = _REPORTS[options.report]
    _write_or_show(
        report(
            _mart(options), **_get_supplied_options(options, report, "day", "limit")
        ),
        options,
    )


def _sql(options: Namespace) -> None:
    """Run an ad hoc SQL query on a mart."""
    register_views(_mart(options), _LAYOUTS[options.layout])
    _write_or_show(_spark().sql(options.query), options)


def _stream(options: Namespace) -> None:
    """Process the available edit files, or keep processing new ones with --interval."""
    consumer = _CONSUMERS[options.consumer](
        Mart(_spark(), options.folder, _LAYOUTS[options.layout])
    )
    edits = feed.read_edit_stream(_spark(), options.inbox, options.files_per_batch)
    feed.start(
        edits,
        consumer,
        f"{options.folder}/_progress/{options.consumer}",
        options.interval,
    ).awaitTermination()


def _run(options: Namespace) -> None:
    """Run a job on a data folder of Parquet extracts."""
    job = JOBS[options.job]
    _write_or_show(
        job(
            _spark(),
            options.data_dir,
            **_get_supplied_options(options, job, "location"),
        ),
        options,
    )


def _jobs(_: Namespace) -> None:
    """List the jobs available to the 'run' command."""
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )


def _ddl(options: Namespace) -> None:
    """Print the DDL statements that create the mart's tables in a database."""
    for table in _LAYOUTS[options.layout]:
        for statement in DIALECTS[options.dialect].statements(table):
            print(f"{statement};")


def _unused(options: Namespace) -> None:
    """List the folders left by a table's superseded and failed writes, for a retention job to delete."""
    for folder in Table(_spark(), options.table).unused_folders():
        print(folder)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _mart(options: Namespace) -> Mart | Database:
    return (
        _build_database(options.mart, options)
        if options.mart.startswith("jdbc:")
        else Mart(_spark(), options.mart)
    )


def _build_database(url: str, options: Namespace) -> Database:
    properties = dict(option.split("=", 1) for option in options.option)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(_spark(), url, properties, options.connections)


def _get_supplied_options(options: Namespace, func: Callable, *names: str) -> dict:
    """Return the named options that were supplied as kwargs, exiting if ``func`` does not accept one of them."""
    supplied = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    if unsupported := supplied.keys() - inspect.signature(func).parameters.keys():
        raise SystemExit(f"{func.__name__} takes no --{min(unsupported)}")
    return supplied


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
