"""Run one job from the command line and write its result as parquet.

    python -m keyflow --list
    python -m keyflow JOB BASE_DIR OUT_DIR [--master local[8]] [--checkpoint-dir DIR]

``BASE_DIR`` holds the raw tables as ``<name>.parquet``; the result replaces
``OUT_DIR``.  Jobs that keep streaming state or write sinks need a shared
checkpoint folder, from ``--checkpoint-dir`` or the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyflow.plans import fleet, lateness, sensors, streams, text, tournament
from keyflow.session import build_session

MODULES = (sensors, fleet, lateness, tournament, text, streams)


def jobs() -> dict:
    """Every public ``job(spark, base_dir)`` in the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.base_dir and args.out_dir) or args.job not in table:
        parser.print_usage()
        return 2
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"keyflow-{args.job}", args.master, conf)
    table[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
