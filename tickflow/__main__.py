"""Command-line runner: ``python -m tickflow <job> --data-dir DIR [--out PATH] [--set name=value ...]``.

Runs one batch or streaming job over a data folder and writes its result as
Parquet to ``--out``, which must not exist yet (or prints the first rows).  ``--set`` passes job
parameters, such as ``--set topic=stock_prices`` or ``--set symbol=QZV``.
Jobs on the price topic read and write it on Kafka with ``--set servers=broker:9092``;
those that need no other table then do without ``--data-dir``.
``python -m tickflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import ast
import sys

from tickflow.plans import jobs, streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data-dir")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    params = dict(item.split("=", 1) for item in args.set)
    if args.job not in registry or not (args.data_dir or "servers" in params):
        parser.error("give a job from --list, and --data-dir or --set servers=HOST:PORT")
    from tickflow.session import build_session

    spark = build_session(args.master, app_name=f"tickflow-{args.job}")
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
