"""Command line: run a job over a folder of tables, or prepare delivery files.

    python -m pairclass run <job> <root> [--rows N]
    python -m pairclass prepare <lines.parquet> <header.parquet> <out_folder>
    python -m pairclass prepare-files <data_files> <header.txt> <out_folder>
    python -m pairclass train <csv_folder> [--no-header]
"""

from __future__ import annotations

import argparse

from pairclass.plans import classify, contacts, delivery, drift, history, predictors, profile, quality, selection, streams, training
from pairclass.session import local_session

_MODULES = [classify, delivery, quality, profile, predictors, history, streams, training, contacts, drift, selection]


def find_job(name: str):
    for m in _MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pairclass")
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="run a job over a folder of tables and show its result")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--rows", type=int, default=20)
    for name in ("prepare", "prepare-files"):
        p = sub.add_parser(name, help="narrow delivery lines to the chosen fields and write a CSV folder")
        p.add_argument("data")
        p.add_argument("header")
        p.add_argument("out")
    train = sub.add_parser("train", help="train naive Bayes on a CSV folder of prepared samples and show its test metrics")
    train.add_argument("data")
    train.add_argument("--no-header", action="store_true", help="the files have no header lines")
    args = parser.parse_args(argv)
    spark = local_session()
    if args.cmd == "run":
        find_job(args.job)(spark, args.root).show(args.rows, truncate=False)
    elif args.cmd == "train":
        training.train_from_csv(spark, args.data, header=not args.no_header).show(truncate=False)
    elif args.cmd == "prepare":
        delivery.prepare_narrow(spark, args.data, args.header, args.out)
    else:
        delivery.prepare_narrow_files(spark, args.data, args.header, args.out)


if __name__ == "__main__":
    main()
