"""Command line: count whitespace-separated tokens and write ``word<TAB>count`` lines.

    python -m tessera.jobs.word_count INPUT OUTPUT [--format parquet|text] [--column text]

INPUT is a Parquet table with a text column, or text files (one row per line).
"""

from __future__ import annotations

import argparse

from tessera.plans.wordcount import word_count_of, write_word_count
from tessera.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--column", default="text")
    args = parser.parse_args(argv)
    spark = get_session("word-count")
    if args.format == "text":
        texts = spark.read.text(args.input).withColumnRenamed("value", args.column)
    else:
        texts = spark.read.parquet(args.input)
    write_word_count(word_count_of(texts, args.column), args.output)


if __name__ == "__main__":
    main()
