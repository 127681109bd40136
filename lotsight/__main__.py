"""Run one query by name: ``python -m lotsight <query> <root> [--out PATH] [--show N] [--state PATH]``.

``root`` is a folder of source tables (``supply_lots.parquet`` ...). With ``--out`` the
result is written as Parquet; otherwise the first ``--show`` rows are printed. With
``--state``, a job that loads files keeps its tables and progress there between runs."""

from __future__ import annotations

import argparse
import inspect

from lotsight import jobs
from lotsight.session import get_session


def available_queries() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lotsight", description=__doc__)
    parser.add_argument("query", choices=available_queries())
    parser.add_argument("root", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--state", help="folder in which a loading job keeps its tables and progress")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.query)
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.query} keeps no state")
    spark = get_session(args.master)
    result = job(spark, args.root, **({"state": args.state} if args.state else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
