"""Command line: load raw archive files, and run export jobs over a folder of tables.

    spark-submit --py-files forgetrail.zip -m forgetrail export ROOT OUT [NAME ...]
    python -m forgetrail load ROOT OUT
    python -m forgetrail list

``load`` decodes the stored archive files. ``export`` writes each named export (all by default) into ``OUT/<name>``;
``list`` prints the export names. Session settings come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from forgetrail.plans.exports import EXPORTS, run_exports

    parser = argparse.ArgumentParser(prog="forgetrail")
    sub = parser.add_subparsers(dest="command", required=True)
    exp = sub.add_parser("export", help="run export jobs")
    exp.add_argument("root", help="folder holding the stored tables (<name>.parquet)")
    exp.add_argument("out", help="output folder; each export writes OUT/<name> and fails if it exists")
    exp.add_argument("names", nargs="*", help="exports to run (default: all)")
    load = sub.add_parser("load", help="decode stored archive files into events, quarantine and counts")
    load.add_argument("root", help="folder holding archive_files.parquet")
    load.add_argument("out", help="output folder for events, quarantine and corrupt_counts; none of them may exist")
    sub.add_parser("list", help="print the export names")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(EXPORTS))
        return 0
    from pyspark.sql import SparkSession

    if args.command == "load":
        from forgetrail.plans.archive import run_archive_load

        run_archive_load(SparkSession.builder.appName("forgetrail-load").getOrCreate(), args.root, args.out)
        return 0
    unknown = [n for n in args.names if n not in EXPORTS]
    if unknown:
        parser.error(f"unknown exports: {', '.join(unknown)}")
    spark = SparkSession.builder.appName("forgetrail-export").getOrCreate()
    run_exports(spark, args.root, args.out, args.names or None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
