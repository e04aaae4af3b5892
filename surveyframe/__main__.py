"""Run one analysis from the command line.

    python -m surveyframe home_vs_married /data/tables --show 20
    python -m surveyframe income_change_table /data/tables --out /data/out/income_change --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from surveyframe.plans import brackets, catalog, charts, home_shares, incomes, living, maps, odds, persons, weights
from surveyframe.session import build_session

ANALYSIS_MODULES = (living, home_shares, odds, charts, persons, weights, incomes, maps, brackets, catalog)


def analyses() -> dict:
    """Every public ``(spark, root, ...)`` analysis in the plan modules, by name."""
    found = {}
    for module in ANALYSIS_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("write_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = analyses()
    parser = argparse.ArgumentParser(prog="surveyframe", description="Run one survey analysis.")
    parser.add_argument("analysis", choices=sorted(known))
    parser.add_argument("root", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = known[args.analysis](spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
