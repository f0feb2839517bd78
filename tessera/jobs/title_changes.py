"""Command line for the change-message jobs.

    python -m tessera.jobs.title_changes hourly INPUT OUTPUT --checkpoint DIR
    python -m tessera.jobs.title_changes season-filter INPUT OUTPUT --checkpoint DIR

INPUT is a Parquet table or folder of messages (msg_offset, msg_partition, msg_key, value,
msg_ts). 'hourly' keeps the complete result table of every micro-batch under
OUTPUT/batch_id=N and the final table in OUTPUT-final; 'season-filter' appends the kept
messages to OUTPUT.
"""

from __future__ import annotations

import argparse

from tessera.plans import titles as ti
from tessera.session import get_session
from tessera.streaming import sinks
from tessera.streaming.sources import file_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["hourly", "season-filter"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    spark = get_session(f"title-{args.command}")
    messages = file_stream(spark, args.input, ti.MESSAGE_TABLE_SCHEMA)
    if args.command == "hourly":
        state = sinks.run_to_final_state(spark, ti.hourly_change_counts(messages), ["window_start", "title_id"],
                                         args.output, args.checkpoint, mode="complete")
        state.write.mode("overwrite").parquet(f"{args.output}-final")
    else:
        sinks.append_to_folder(ti.decode_changes(messages), args.output, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
