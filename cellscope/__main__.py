"""Command line: run one job over a folder of feeds.

    python -m cellscope list
    python -m cellscope run roaming_alerts /data/feeds --param current_slot="2026-05-12 08:00:00"
    spark-submit --py-files cellscope.zip cellscope/__main__.py run experience_summary /data/feeds \\
        --param circle=DV --output /data/out/summary

Parameters are passed as ``name=value`` text; lists are comma-separated.
Without ``--output`` the first rows are shown; ``--output`` must name a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["usage", "roaming", "cells", "experience", "network", "clustering", "streams", "daily", "warehouse"]


def jobs() -> dict:
    """Every public job ``f(spark, data_dir, ...)`` of ``cellscope.plans``."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(f"cellscope.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fname.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def _value(fn, key: str, text: str):
    ann = str(inspect.signature(fn).parameters[key].annotation)
    if "Iterable" in ann or "Sequence" in ann or "list" in ann:
        return [x for x in text.split(",") if x]
    if ann.startswith("int"):
        return int(text)
    if ann.startswith("float"):
        return float(text)
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cellscope")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[])
    run.add_argument("--output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cellscope-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    for item in args.param:
        key, _, text = item.partition("=")
        kwargs[key] = _value(fn, key, text)
    df = fn(spark, args.data_dir, **kwargs)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
