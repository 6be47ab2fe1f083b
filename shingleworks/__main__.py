"""Run one named query over a table folder and write its result.

    python -m shingleworks near_duplicate_pairs /data/tables /data/out/pairs
    python -m shingleworks stream_corpus_pairs /data/tables /data/out/pairs --format csv

The session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shingleworks.plans import catalog
from shingleworks.streaming import catalog as streams


def _query(name: str):
    for module in (catalog, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shingleworks", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("out")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shingleworks-{args.query}").getOrCreate()
    result = _query(args.query)(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
