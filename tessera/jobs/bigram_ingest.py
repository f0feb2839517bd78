"""Command line: read headerless tab-separated bigram files with the declared schema, write Parquet.

    python -m tessera.jobs.bigram_ingest INPUT OUTPUT
"""

from __future__ import annotations

import argparse

from tessera.plans.bigrams import bigram_tsv_ingest
from tessera.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = get_session("bigram-ingest")
    bigram_tsv_ingest(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
