"""Command line for the traffic-sensor jobs.

    python -m tessera.jobs.traffic to-parquet      INPUT OUTPUT   # raw records to day-partitioned Parquet
    python -m tessera.jobs.traffic consolidate     INPUT OUTPUT   # day folders to one dataset
    python -m tessera.jobs.traffic publish-stream  INPUT TOPIC --checkpoint DIR [--servers HOSTS] [--cap ROWS]
    python -m tessera.jobs.traffic publish-batch   INPUT TOPIC [--servers HOSTS]
    python -m tessera.jobs.traffic class-count     INPUT OUTPUT --checkpoint DIR
    python -m tessera.jobs.traffic minute-count    INPUT OUTPUT --checkpoint DIR
    python -m tessera.jobs.traffic class-window-count INPUT OUTPUT --checkpoint DIR
    python -m tessera.jobs.traffic sliding-count   INPUT OUTPUT --checkpoint DIR
    python -m tessera.jobs.traffic pipeline        INPUT WORKDIR [--servers HOSTS] [--cap ROWS]

INPUT of the record jobs is a Parquet table or folder of raw records (record_id, source_file,
landed_at, body), or with --json a folder of landed day folders of JSON-lines files.
Streaming jobs run until the input present is consumed; run them again with the same
checkpoint to continue with new input. Counting jobs write each micro-batch's changed rows
under OUTPUT/batch_id=N and the final state to OUTPUT-final.
"""

from __future__ import annotations

import argparse

from tessera.plans import traffic as tf
from tessera.session import get_session
from tessera.streaming import sinks

COUNTS = {
    "class-count": (tf.class_counts, ["vehicle_class"]),
    "minute-count": (tf.minute_counts, ["window_start"]),
    "class-window-count": (tf.five_minute_class_counts, ["window_start", "vehicle_class"]),
    "sliding-count": (tf.sliding_window_counts, ["window_start"]),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["to-parquet", "consolidate", "publish-stream", "publish-batch", "pipeline", *COUNTS])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--checkpoint")
    parser.add_argument("--servers")
    parser.add_argument("--cap", type=int, help="publish at most so many rows, over all runs with this checkpoint; no limit by default")
    parser.add_argument("--multiline", action="store_true", help="each landed file holds one record or array over many lines")
    parser.add_argument("--json", action="store_true", help="INPUT is a folder of landed JSON day folders")
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    spark = get_session(f"traffic-{args.command}")

    def raw():
        return tf.read_landed_json(spark, args.input, args.multiline) if args.json else spark.read.parquet(args.input)

    if args.command == "to-parquet":
        tf.json_to_day_parquet(raw(), args.output)
    elif args.command == "consolidate":
        tf.consolidate(spark, args.input, args.output)
    elif args.command == "publish-stream":
        tf.publish_records_stream(spark, args.input, args.output, args.checkpoint, args.servers, args.cap,
                                  max_files_per_trigger=args.max_files_per_trigger)
    elif args.command == "publish-batch":
        sinks.publish_batch(spark.read.schema(tf.RECORD_SCHEMA).parquet(args.input), args.output, args.servers)
    elif args.command == "pipeline":
        state = tf.files_to_window_counts(spark, raw(), args.output, args.servers, args.cap)
        state.write.mode("overwrite").parquet(f"{args.output}/final")
    else:
        build, keys = COUNTS[args.command]
        stream = build(tf.record_stream(spark, args.input, args.max_files_per_trigger))
        state = sinks.run_to_final_state(spark, stream, keys, args.output, args.checkpoint)
        state.write.mode("overwrite").parquet(f"{args.output}-final")


if __name__ == "__main__":
    main()
