"""Run one job from the command line.

    python -m rxsavings JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

JOB is the name of a job in `rxsavings.plans` (`python -m rxsavings --list` prints them).
With --out the result is written there as Parquet (the path must not exist yet);
otherwise the first N rows are shown.  --set gives a job's own parameters, as JSON or plain
text: `--set fee=12 --set store_path=/data/summary --set 'f={"classes": ["Cardiovascular"]}'`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import json
import sys

from rxsavings.operators.view import SummaryFilter

PLAN_MODULES = ("summary_jobs", "pricing_jobs", "claims_jobs", "build_jobs", "review_jobs")


def jobs() -> dict:
    """Every job: a public function of (spark, tables_dir) defined in a plans module."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"rxsavings.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def parameters(settings: list[str]) -> dict:
    """NAME=VALUE settings as arguments of a job; `f` holds the report filters."""
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        try:
            found[name] = json.loads(value)
        except json.JSONDecodeError:
            found[name] = value
    if "f" in found:
        found["f"] = SummaryFilter(**found["f"])
    if "day" in found:
        found["day"] = dt.date.fromisoformat(found["day"])
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rxsavings", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; may be repeated")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    from rxsavings.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir, **parameters(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
