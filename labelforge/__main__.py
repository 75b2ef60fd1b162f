"""Command line for the daily jobs and the named reports.

    python -m labelforge positive-export --root WAREHOUSE --target DATASETS --ledger LEDGER [--allow ...] --build 1.61
    python -m labelforge negative-export --root WAREHOUSE --target DATASETS --ledger LEDGER --build 1.61
    python -m labelforge train --root WAREHOUSE --out MODEL_DIR
    python -m labelforge score --root WAREHOUSE --bundle MODEL_DIR/bundle --out SCORES
    python -m labelforge report NAME --root WAREHOUSE --out RESULT

Results are written as Parquet; export results are also printed. Run it with ``spark-submit`` on a
cluster (the session then comes from the submit settings) or directly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from labelforge import queries, settings
from labelforge.session import make_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="labelforge", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    pos = sub.add_parser("positive-export", help="publish one gated snapshot per selected deletion reason")
    neg = sub.add_parser("negative-export", help="publish the gated negative (legit) snapshot")
    for job in (pos, neg):
        job.add_argument("--root", required=True, help="warehouse root holding <table>.parquet")
        job.add_argument("--target", required=True, help="folder the snapshots are published under")
        job.add_argument("--ledger", required=True, help="export ledger table (Parquet)")
        job.add_argument("--build", required=True, help="version to publish, such as 1.61")
    pos.add_argument("--allow", default=f"{settings.CONTENT}.{settings.CONTACT_REQUEST}",
                     help="comma-separated content.name entries")

    train = sub.add_parser("train", help="split, fit, evaluate and save a scoring bundle")
    train.add_argument("--root", required=True)
    train.add_argument("--out", required=True, help="folder for scores, evaluation tables and the bundle")

    score = sub.add_parser("score", help="score every live question with a saved bundle")
    score.add_argument("--root", required=True)
    score.add_argument("--bundle", required=True)
    score.add_argument("--out", required=True)

    report = sub.add_parser("report", help="run a named report and write its rows")
    report.add_argument("name", help="a function of labelforge.queries taking (spark, root)")
    report.add_argument("--root", required=True)
    report.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = make_session()
    from labelforge.plans import exports, training
    from labelforge.sources import warehouse as wh

    if args.command == "positive-export":
        exports.positive_export(spark, args.root, args.target, args.ledger, args.allow, args.build).show(
            truncate=False)
    elif args.command == "negative-export":
        exports.negative_export(spark, args.root, args.target, args.ledger, args.build).show(truncate=False)
    elif args.command == "train":
        training.train_and_evaluate(spark, queries.training_rows(spark, args.root), args.out,
                                    wh.read_table(spark, args.root, "word_vectors"))
    elif args.command == "score":
        training.batch_score(spark, wh.read_table(spark, args.root, "questions"), args.bundle).write.parquet(args.out)
    elif args.command == "report":
        report = getattr(queries, args.name, None)
        if report is None or not callable(report) or args.name.startswith("_"):
            print(f"unknown report {args.name!r}", file=sys.stderr)
            return 2
        report(spark, args.root).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
