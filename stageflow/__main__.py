"""Command line: run one job over a folder of tables and show or store its result.

    python -m stageflow list
    python -m stageflow run rated_assessment /data/clinic --show 20
    python -m stageflow run score_visits /data/clinic --model-dir /shared/models/stage --out /shared/out/scores

On a cluster, submit with `spark-submit -m stageflow ...` or leave `--master`
unset so the launcher decides.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stageflow.plans import files, followup, model_choice, models, requests, screening, snapshot, stewardship, summaries, uploads, visits
from stageflow.streaming import jobs as streams

MODULES = (visits, summaries, requests, models, model_choice, followup, screening, stewardship, uploads, snapshot, files, streams)


def jobs() -> dict:
    """Every job: a public function whose first two parameters are `spark` and `data_dir`."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stageflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the Parquet tables")
    run.add_argument("--master", help="Spark master, e.g. local[8]; unset on a cluster")
    run.add_argument("--model-dir", help="saved model folder, for jobs that score")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see `python -m stageflow list`")

    from stageflow.session import build_session

    spark = build_session(args.master)
    fn = table[args.job]
    kwargs = {}
    if args.model_dir and "model_dir" in inspect.signature(fn).parameters:
        kwargs["model_dir"] = args.model_dir
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
