"""Run a hushline job from the command line and write its result as Parquet.

    python -m hushline <job> <tables_dir> <output> [--checkpoint-dir DIR] [--master URL]
    python -m hushline --list

The checkpoint folder defaults to the session's ``spark.checkpoint.dir``; it must be a folder
every executor can reach. The output must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from hushline.plans import audio, broadcasts, capture, corpus, folders, live, models, recordings, stored, training_text
from hushline.session import build_session

# Jobs that store their result come last, in place of those that only compute it.
MODULES = [capture, training_text, models, audio, corpus, live, broadcasts, folders, recordings, stored]


def jobs() -> dict[str, object]:
    """Every public job function ``(spark, tables_dir, ...) -> DataFrame`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hushline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.tables_dir and args.output):
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(available))}")
    spark = build_session(f"hushline-{args.job}", master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    available[args.job](spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
