"""Run one catalog job from the command line and write its result as Parquet.

    python -m marquee list
    python -m marquee run shelves.featured_movies /data/catalog /data/out/featured
    python -m marquee run loaders.load_full_catalog /data/landing /data/out/report --target /data/catalog

``run`` takes a job as ``module.function`` from ``marquee.plans`` or
``marquee.streaming``, the data location it reads, and the folder to write the
result to. Extra ``--name value`` options are passed to the job as keyword
arguments (``target`` for jobs that write; numbers are converted).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from marquee import plans, streaming
from marquee.session import build_session


def jobs() -> dict[str, object]:
    """Every job: public functions of the plan and streaming modules whose
    first two parameters are ``spark`` and ``location``."""
    found = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "location"]:
                    found[f"{info.name}.{name}"] = fn
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """List the jobs, or run one and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("location")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and scratch tables")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args, extra = parser.parse_known_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    options = {}
    for i in range(0, len(extra), 2):
        options[extra[i].lstrip("-").replace("-", "_")] = _value(extra[i + 1])
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"marquee {args.job}", master=args.master, conf=conf)
    result = registry[args.job](spark, args.location, **options)
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
