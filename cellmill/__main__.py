"""Command-line entry point. Run ``python -m cellmill`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cellmill.errors import CellmillError
from cellmill.operators.reads import count_rows
from cellmill.operators.regions import Regions
from cellmill.options import READERS, ImportOptions
from cellmill.plans.importing import run_import
from cellmill.tables.bulk import BulkOutput
from cellmill.tables.table import CellTable, create_table, drop_table, retired_folders


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if rejected or strict mode hits a bad record."""
    args = _build_parser().parse_args(argv)
    try:
        _run_command(SparkSession.builder.getOrCreate(), args)
    except (CellmillError, AnalysisException) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "create":
            create_table(spark, args.table, args.families, args.binary)
        case "drop":
            drop_table(spark, args.table)
        case "import":
            cli_options = {
                f.name: getattr(args, f.name, None) for f in fields(ImportOptions)
            }
            options = ImportOptions(
                **{k: v for k, v in cli_options.items() if v is not None}
            )
            kwargs = {
                "bulk_path": args.bulk_output,
                "regions": Regions(args.region_start),
            }
            print(
                json.dumps(
                    asdict(run_import(spark, args.input, options, args.table, **kwargs))
                )
            )
        case "load-bulk":
            BulkOutput(spark, args.folder).load_into(CellTable(spark, args.table))
        case "scan":
            CellTable(spark, args.table).scan(ordered=True).show(
                args.limit, truncate=False
            )
        case "get":
            CellTable(spark, args.table).get(args.keys).show(args.limit, truncate=False)
        case "retired":
            print(*retired_folders(spark, args.table), sep="\n")
        case "count":
            count_rows(CellTable(spark, args.table).writes()).show(1000, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellmill", description="Load delimited text files."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("table", help="the table's folder")
        return subparser

    create_cmd = add_command("create", "create an empty table")
    create_cmd.add_argument("families", nargs="+")
    create_cmd.add_argument(
        "--binary", action="store_true", help="keep keys and values as bytes"
    )
    add_command("drop", "drop a table")
    add_command("load-bulk", "add a bulk output folder to a table").add_argument(
        "folder"
    )
    add_command("count", "count a table's rows")
    scan_cmd = add_command("scan", "show a table's first cells in key order")
    scan_cmd.add_argument("--limit", type=int, default=100)
    get_cmd = add_command("get", "show the cells of some rows")
    get_cmd.add_argument("keys", nargs="+")
    get_cmd.add_argument("--limit", type=int, default=100)
    add_command(
        "retired", "list the folders that a table, or a dropped one, no longer uses"
    )

    import_cmd = add_command(
        "import", "import files into a table, or turn them into bulk output for it"
    )
    import_cmd.add_argument("input", help="a file, folder or glob")
    import_cmd.add_argument(
        "--columns", required=True, help="such as HBASE_ROW_KEY,m:title,c"
    )
    import_cmd.add_argument(
        "--record-sep", help="the text between records (default: LF)"
    )
    import_cmd.add_argument(
        "--field-sep", help="the text between fields (default: tab)"
    )
    import_cmd.add_argument(
        "--strip-until", help="the marker that ends each field's label"
    )
    import_cmd.add_argument(
        "--ts", type=int, help="the version stamp (default: now, in milliseconds)"
    )
    import_cmd.add_argument(
        "--strict", action="store_true", help="fail on the first bad record"
    )
    import_cmd.add_argument(
        "--binary", action="store_true", help="don't read the files as UTF-8"
    )
    import_cmd.add_argument(
        "--reader", choices=READERS, help="how files are read (default: exact)"
    )
    import_cmd.add_argument(
        "--bulk-output", help="write sorted files here and leave the table alone"
    )
    import_cmd.add_argument(
        "--region-start",
        action="append",
        default=[],
        help="a key at which bulk files are divided",
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
