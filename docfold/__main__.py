"""Run a docfold job from the command line.

    python -m docfold list
    python -m docfold run denormalize_mailpieces --root /data/mail --out /data/out/documents
    python -m docfold run sync_documents --root /data/mail --param as_of="2026-12-01 00:00:00"

Jobs are the functions of ``docfold.plans`` that take ``(spark, root)``. With
``--out`` the result is written as Parquet; without it a few rows are shown.
The session comes from ``spark-submit`` settings, or a local one is built.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from docfold.plans import documents, logs, pieces, quality, repair, reports, risk, streams, sync

_MODULES = (documents, pieces, logs, quality, reports, streams, risk, sync, repair)


def jobs() -> dict:
    """Every public plan function whose first parameters are (spark, root) and that returns a batch result.

    Stream builders (``*_stream``), starters (``start_*``) and single polls (``poll_*``)
    are parts of jobs, not jobs.
    """
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if name.endswith("_stream") or name.startswith(("poll_", "start_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str, kind: str):
    """A parameter's value; text parameters such as barcodes keep their digits as they are."""
    if text.lower() in ("none", "null"):
        return None
    if kind.startswith("str"):
        return text
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m docfold")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="key=value, repeatable")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    from docfold.session import build_session

    spark = SparkSession.getActiveSession() or build_session()
    kinds = {k: str(p.annotation) for k, p in inspect.signature(available[args.job]).parameters.items()}
    result = available[args.job](spark, args.root, **{k: _value(v, kinds.get(k, "")) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
