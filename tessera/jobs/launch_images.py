"""Command line: extract the distinct image URLs of fetched launch-feed pages.

    python -m tessera.jobs.launch_images INPUT OUTPUT [--format json|parquet]

INPUT is a folder of JSON feed pages (read with the declared page schema) or a Parquet table
of pages; OUTPUT receives Parquet rows (image_url, file_name, refs).
"""

from __future__ import annotations

import argparse

from tessera.plans.launches import LAUNCH_PAGE_SCHEMA, image_urls_of, read_feed
from tessera.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["json", "parquet"], default="json")
    args = parser.parse_args(argv)
    spark = get_session("launch-images")
    pages = read_feed(spark, args.input) if args.format == "json" else spark.read.schema(LAUNCH_PAGE_SCHEMA).parquet(args.input)
    image_urls_of(pages).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
