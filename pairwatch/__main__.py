r"""Run one job or report from the command line.

    python -m pairwatch plans.screening.screen_pairs /data/markets --show 20
    python -m pairwatch plans.pricing.record_ticks /data/markets
    python -m pairwatch plans.screening.daily_price_bars /data/markets --out /data/reports/daily_bars
    python -m pairwatch plans.store.market_refresh /data/markets --set store=/data/store \
        --set as_of=2026-12-01T12:00:00+00:00 --set min_age=6h --set max_tax=40

The first argument names a ``(spark, root) -> DataFrame`` function under
``pairwatch``; the result is shown, or written as Parquet to a new folder with
``--out``.  ``--set`` passes further arguments of the function: numbers, ISO
times, hours such as ``6h``, or text.  On a cluster, submit this module with ``spark-submit`` and set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import re
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from pairwatch.session import RECOMMENDED_CONF


def resolve(target: str):
    module, _, name = target.rpartition(".")
    if not module:
        raise SystemExit(f"expected module.function, got {target!r}")
    return getattr(importlib.import_module(f"pairwatch.{module}"), name)


def setting(text: str) -> tuple[str, object]:
    """The name and value of one ``name=value`` argument."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    if re.fullmatch(r"\d+", value):
        return name, int(value)
    if re.fullmatch(r"\d+\.\d+", value):
        return name, float(value)
    if re.fullmatch(r"\d+(\.\d+)?h", value):
        return name, timedelta(hours=float(value[:-1]))
    if re.match(r"\d{4}-\d\d-\d\d", value):
        return name, datetime.fromisoformat(value)
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pairwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="function under pairwatch, e.g. plans.screening.screen_pairs")
    parser.add_argument("root", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", type=setting, action="append", default=[], metavar="NAME=VALUE", help="a job setting")
    args = parser.parse_args(argv)

    builder = (
        SparkSession.builder.appName(f"pairwatch {args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = resolve(args.job)(spark, args.root, **dict(args.set))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
