"""Run one report or job from the command line.

    python -m velocast <module>.<query> <data_dir> [--rows N] [--output PATH]
        [--master local[8]] [--shuffle-partitions N]

``<module>.<query>`` names a function in ``velocast.plans`` (for example
``training.train_demand_model``). The result is shown, or written as Parquet to
``--output``, which is replaced.
"""

from __future__ import annotations

import argparse
import importlib

from velocast.session import build_session


def resolve(name: str):
    module, _, query = name.rpartition(".")
    if not module or query.startswith("_"):
        raise SystemExit(f"expected <module>.<query>, got {name!r}")
    fn = getattr(importlib.import_module(f"velocast.plans.{module}"), query, None)
    if not callable(fn):
        raise SystemExit(f"no query {query!r} in velocast.plans.{module}")
    return fn


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m velocast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = query(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
