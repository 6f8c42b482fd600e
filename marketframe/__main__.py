"""Run one job from the command line.

    python -m marketframe list
    python -m marketframe JOB BASE [--show N] [--out PATH]

``BASE`` is the folder holding the stored tables. The result is shown (``--show``, default
20 rows) or written as Parquet (``--out``). Under ``spark-submit`` the session comes from the
submit options; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketframe.plans import accounts, backtest, bars, contracts, indicators, signals

MODULES = (bars, indicators, contracts, accounts, signals, backtest)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            needed = [p for p, v in params.items() if v.default is v.empty and v.kind is not v.VAR_KEYWORD]
            if fn.__module__ == module.__name__ and not name.startswith("_") and needed == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.base:
        parser.error(f"unknown job {args.job!r} or missing BASE; 'list' shows the jobs")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marketframe {args.job}").getOrCreate()
    df = available[args.job](spark, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
