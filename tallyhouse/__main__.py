"""Run one job from the command line.

    python -m tallyhouse JOB SOURCE_DIR [--out PATH] [--show N]
    python -m tallyhouse --list

The session comes from ``spark-submit`` settings (or local defaults); set
``spark.checkpoint.dir`` to a shared folder.  ``--out`` writes the result as
Parquet to a new folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyhouse import jobs
from tallyhouse.session import build_session, checkpoint_dir


def available_jobs() -> dict[str, object]:
    """Every public function of ``tallyhouse.jobs`` taking (spark, source_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if name in ("build_warehouse", "loaded_warehouse"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyhouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:30s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in known or not args.source_dir:
        parser.error(f"give a job ({', '.join(sorted(known))}) and a source folder")
    spark = build_session(app_name=f"tallyhouse-{args.job}")
    checkpoint_dir(spark)
    result = known[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
