"""Command line: run a job over a folder of tables, or the file-to-file batch jobs.

    python -m solstice run <job> <tables_folder> [--show N] [--out PATH]
    python -m solstice winter-max <store> <output> <station_metadata> [parts] [--column N]
    python -m solstice ingest <landing_folder> <store> [--quarantine] [--rows-per-file N]
    python -m solstice export <store> <output>
    python -m solstice refresh <store> <landing_folder> <station_metadata> <output> [--column N] [--rows-per-file N]
    python -m solstice import-legacy <folder> <store>
    python -m solstice list

With spark-submit the same module runs on a cluster; set spark.checkpoint.dir
to a shared folder for jobs that write intermediate results.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession


def session() -> SparkSession:
    """The active session, or that of the submitted application, or a local one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    # spark-submit starts the JVM first and names its port here.
    if "PYSPARK_GATEWAY_PORT" in os.environ or "--master" in os.environ.get("PYSPARK_SUBMIT_ARGS", ""):
        return SparkSession.builder.appName("solstice").getOrCreate()
    from solstice.session import local_session

    return local_session()


def _job_names() -> list[str]:
    from solstice import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="solstice")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    wm = sub.add_parser("winter-max", help="winter maximum from a store to year<TAB>text files")
    wm.add_argument("store")
    wm.add_argument("output")
    wm.add_argument("metadata")
    wm.add_argument("parts", nargs="?", type=int, default=2)
    wm.add_argument("--column", type=int, default=6, help="position of the measure in a line, from 0")
    ing = sub.add_parser("ingest", help="unpack new bundles of a landing folder into a store")
    ing.add_argument("landing")
    ing.add_argument("store")
    ing.add_argument("--quarantine", action="store_true", help="set unreadable bundles aside instead of failing")
    ing.add_argument("--rows-per-file", type=int, default=1_000_000, help="most lines in one file of the store")
    ex = sub.add_parser("export", help="write a store's data lines as year<TAB>station,line text")
    ex.add_argument("store")
    ex.add_argument("output")
    ref = sub.add_parser("refresh", help="merge new bundles into a store and report how the yearly winners change")
    ref.add_argument("store")
    ref.add_argument("landing")
    ref.add_argument("metadata")
    ref.add_argument("output", help="folder for the merged store, the winners and the changes")
    ref.add_argument("--column", type=int, default=6, help="position of the measure in a line, from 0")
    ref.add_argument("--rows-per-file", type=int, default=1_000_000, help="most lines in one file of the store")
    leg = sub.add_parser("import-legacy", help="convert a folder of the old key/value store into a line store")
    leg.add_argument("folder")
    leg.add_argument("store")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = session()
    if args.command == "run":
        from solstice import jobs

        if args.job not in _job_names():
            parser.error(f"unknown job {args.job}")
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "winter-max":
        from solstice.plans import results

        results.run_max_value_by_year(spark, args.store, args.output, args.metadata, args.parts, args.column)
    elif args.command == "ingest":
        from solstice.plans import ingest
        from solstice.sources import archives

        landed = archives.read_landing_folder(spark, args.landing)
        ingest.ingest_archives(spark, landed, args.store, on_corrupt="quarantine" if args.quarantine else "fail",
                               max_rows_per_file=args.rows_per_file)
    elif args.command == "export":
        from solstice.plans import store as store_jobs
        from solstice.sources import store as io

        store_jobs.write_export_by_year(io.read_store(spark, args.store), args.output)
    elif args.command == "refresh":
        from solstice.plans import refresh, results
        from solstice.sources import archives, stations

        refresh.refresh_winners(
            results.load_lines(spark, args.store), archives.read_landing_folder(spark, args.landing),
            stations.read_stations(results.load_station_lines(spark, args.metadata)), args.output, args.column,
            args.rows_per_file).orderBy("year").show(1000)
    elif args.command == "import-legacy":
        from solstice.plans import legacy as import_jobs
        from solstice.sources import legacy

        import_jobs.import_legacy_store(legacy.read_legacy_folder(spark, args.folder), args.store)
    return 0


if __name__ == "__main__":
    sys.exit(main())
