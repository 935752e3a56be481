"""Command line: `python -m blotter <command> ...` (or `spark-submit blotter/__main__.py ...`).

  build  --raw SRC --bands SRC --target DIR [--namespace NS]   full refresh of the warehouse
  publish --raw SRC --bands SRC --store DIR [--namespace NS]   full refresh as a new version, which
                                                               readers see whole or not at all
  load   --raw SRC --target DIR --load-id ID                   insert-if-absent load of a delivery
  job    NAME --source-dir DIR --out DIR [--format parquet]    run a named job and write its rows
         [--set NAME=VALUE ...]                                to a new folder (never replaced)

SRC is a catalog table name or a path; with `--input-format csv` paths hold CSV files with a header.
`--set` gives a job's parameters, such as `min_division=5000`; `none` lifts a threshold. Spark settings
come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter import jobs
from blotter.plans.quality import full_refresh
from blotter.plans.versions import publish_version
from blotter.plans.warehouse import load_delivery
from blotter.sources.raw import read_age_bands, read_raw


def parameter(text: str) -> tuple[str, int | str | None]:
    """NAME=VALUE as a job parameter: a whole number, `none`, or a text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    if value.lower() == "none":
        return name, None
    return name, int(value) if value.lstrip("-").isdecimal() else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("--raw", required=True)
    b.add_argument("--bands", required=True)
    b.add_argument("--target", required=True)
    b.add_argument("--namespace")
    b.add_argument("--input-format", default="parquet")
    p = sub.add_parser("publish")
    p.add_argument("--raw", required=True)
    p.add_argument("--bands", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--namespace")
    p.add_argument("--input-format", default="parquet")
    ld = sub.add_parser("load")
    ld.add_argument("--raw", required=True)
    ld.add_argument("--target", required=True)
    ld.add_argument("--load-id", required=True)
    ld.add_argument("--input-format", default="parquet")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--source-dir", required=True)
    j.add_argument("--out", required=True)
    j.add_argument("--format", default="parquet")
    j.add_argument("--set", dest="parameters", type=parameter, action="append", default=[])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"blotter-{args.command}").getOrCreate()
    if args.command == "build":
        _, checks = full_refresh(read_raw(spark, args.raw, args.input_format),
                                 read_age_bands(spark, args.bands, args.input_format), args.target,
                                 namespace=args.namespace)
        checks.show(truncate=False)
    elif args.command == "publish":
        version = publish_version(read_raw(spark, args.raw, args.input_format),
                                  read_age_bands(spark, args.bands, args.input_format), args.store, args.namespace)
        print(f"published version {version}")
    elif args.command == "load":
        load_delivery(read_raw(spark, args.raw, args.input_format), args.target, args.load_id)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        unknown = ({name for name, _ in args.parameters}
                   - set(list(inspect.signature(job).parameters)[2:]))
        if unknown:
            parser.error(f"{args.name} has no parameter {min(unknown)!r}")
        rows = job(spark, args.source_dir, **dict(args.parameters))
        (rows.write.mode("errorifexists").format(args.format).option("header", True)
         .save(args.out))


if __name__ == "__main__":
    main()
