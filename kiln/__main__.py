"""Run a job from the command line.

    python -m kiln list
    python -m kiln run actions.cohort_retention /data/warehouse [--out /data/out/retention]

``run`` builds a session, runs ``kiln.plans.<module>.<job>(spark, base_dir)`` and
either writes the result as Parquet to ``--out`` (a new path) or shows its first
rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import kiln.plans
from kiln.session import build_session


def jobs() -> dict[str, object]:
    """Every public job of ``kiln.plans``: functions whose first two parameters
    are ``spark`` and ``base_dir``."""
    found = {}
    for info in pkgutil.iter_modules(kiln.plans.__path__):
        module = importlib.import_module(f"kiln.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kiln")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.job, for example actions.cohort_retention")
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here (a new path)")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    spark = build_session(app_name=f"kiln {args.job}", master=args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
