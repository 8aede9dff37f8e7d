"""Command line: run one report or job over a folder of tables.

    python -m shelfscope list
    python -m shelfscope run top_product_per_month /data/retail [--out /data/out/top] [--show 20]

Under spark-submit the cluster's master and ``spark.checkpoint.dir`` apply; run
locally, a ``local[*]`` session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .operators import approx, feed_reports, inventory, pricing, profiling, quality, sales, seasonal, trends
from .plans import feed_jobs, pipelines, reports, table_jobs
from .session import build_session

_MODULES = (reports, feed_jobs, pipelines, table_jobs)
_HELPERS = {"raw_rows", "cleaned_rows", "new_run_folder", "read_table", "retail_inventory", "write_table", "write_tables"}


def available_jobs() -> dict[str, object]:
    """Every public function of the plan modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


_OPERATORS = (quality, profiling, sales, inventory, seasonal, trends, pricing, approx, feed_reports)


def summary_line(name: str, fn) -> str:
    """First docstring line of the job, or of the operator it runs."""
    for candidate in (fn, *[getattr(m, name, None) for m in _OPERATORS]):
        doc = inspect.getdoc(candidate) if candidate is not None else None
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports and jobs")
    run = commands.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--job-dir", help="for feed jobs: keep output and progress here, and resume from it")
    run.add_argument("--model-dir", help="for the units model: the folder that the model is stored in")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {summary_line(name, fn)}")
        return 0
    if args.name not in jobs:
        print(f"unknown report {args.name!r}; see 'python -m shelfscope list'", file=sys.stderr)
        return 2
    options = {name: value for name, value in (("job_dir", args.job_dir), ("model_dir", args.model_dir)) if value}
    parameters = inspect.signature(jobs[args.name]).parameters
    needed = {name for name, parameter in parameters.items() if parameter.default is parameter.empty} - {"spark", "tables_dir"}
    for name in sorted(options.keys() - parameters.keys() | needed - options.keys()):
        problem = "needs" if name in needed else "takes no"
        print(f"{args.name} {problem} --{name.replace('_', '-')}", file=sys.stderr)
        return 2
    result = jobs[args.name](build_session(), args.tables_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
