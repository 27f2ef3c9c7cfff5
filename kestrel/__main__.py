"""Run one job over a data folder and write its result as Parquet.

    python -m kestrel JOB DATA_DIR OUTPUT_DIR [--master local[8]] [--partitions 64]
    python -m kestrel --list

JOB is a job name such as ``revenue_by_trading_month`` or ``orders.top_customers``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["calendar", "orders", "events", "users", "jobs", "accounts", "ratings", "posts", "models",
           "envelopes", "catalog", "commits", "listings", "sales"]


def jobs() -> dict[str, object]:
    """Every public function of the plan modules taking (spark, data_dir)."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"kestrel.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{name}.{fname}"] = fn
                found.setdefault(fname, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=64)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(k for k in registry if "." in k)))
        return 0
    if args.job not in registry or not args.data_dir or not args.output_dir:
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT_DIR (see --list)")
    from kestrel.session import build_session

    spark = build_session(args.master, f"kestrel {args.job}", args.partitions)
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
