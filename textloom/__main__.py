"""Command line: ``spark-submit -m textloom JOB INPUT OUTPUT [EXTRA_OUTPUT] [--format text]``."""

from __future__ import annotations

import argparse

from textloom.plans.jobs import JOBS
from textloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textloom", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="Parquet line table, or a folder of text files with --format text")
    parser.add_argument("outputs", nargs="+", help="output folder(s); they must not exist")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--sep", default=None, help="field separator (a Java regular expression)")
    args = parser.parse_args(argv)
    spark = build_session()
    extra = {"sep": args.sep} if args.sep is not None else {}
    JOBS[args.job](spark, args.input, *args.outputs, fmt=args.format, **extra)


if __name__ == "__main__":
    main()
