"""Command line: ``python -m linkrank JOB TABLES_DIR [--rounds N] [--cutoff T] [--output DIR] [--show K]``.

Runs one job on a warehouse folder (jobs named ``*_from_files``: an export folder) with the
active Spark configuration (``spark-submit`` settings apply) and prints its first rows. Jobs
that write text or tables put them into the output folder, or else into a new folder below
``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from linkrank.plans import approx_jobs, dump_jobs, export_jobs, graph_reports, history_reports, link_history, link_periods, period_rank, ranking
from linkrank.plans import rank_updates, reach, saved_runs, snapshots, state_jobs, timeline

MODULES = [ranking, timeline, snapshots, graph_reports, history_reports, dump_jobs, export_jobs, state_jobs, approx_jobs, link_history, link_periods, period_rank, rank_updates, reach, saved_runs]


def available_jobs() -> dict[str, object]:
    """Every ``<name>_job(spark, tables_dir, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m linkrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding revisions.parquet and the other tables")
    parser.add_argument("--rounds", type=int, help="rounds to run, for jobs that take them")
    parser.add_argument("--cutoff", help="moment as yyyy-MM-ddTHH:mm:ssZ, for point-in-time jobs")
    parser.add_argument("--output", dest="output_dir", help="folder to write into, for jobs that write")
    parser.add_argument("--export", dest="export_dir", help="folder of export files, for jobs that read one beside the tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    extra = {}
    for option in ("rounds", "cutoff", "output_dir", "export_dir"):
        value = getattr(args, option)
        if value is not None:
            if option not in list(params)[2:]:
                parser.error(f"{args.job} takes no --{option.removesuffix('_dir')}")
            extra[option] = value
    spark = SparkSession.builder.appName(f"linkrank {args.job}").getOrCreate()
    fn(spark, args.tables_dir, **extra).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
