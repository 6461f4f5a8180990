"""Run one query over a folder of raw league tables and show or store its result.

    python -m crease top_scoring_batsmen /data/league --season 2010
    python -m crease column_profile /data/league --output /data/out/profile
"""

from __future__ import annotations

import argparse
import inspect

from crease import queries
from crease.session import build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m crease", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for the five raw tables")
    parser.add_argument("--season", type=int, help="season of a season report or load")
    parser.add_argument("--output", help="store the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    fn = getattr(queries, args.query)
    kwargs = {"season": args.season} if args.season is not None and "season" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
