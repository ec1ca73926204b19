"""Run the pipelines from the command line.

    python -m plantpulse uptimes --source DIR --out DIR [--as-of DATE]
    python -m plantpulse counts  --source DIR --out DIR
    python -m plantpulse all     --health-source DIR --events-source DIR --out DIR

Sources are topic folders of Parquet envelope records (or, with
``--kafka SERVERS``, topic names). Output folders and checkpoints go under
``--out``; run the same command again to resume from the checkpoints. With
``--once`` the jobs process what is available and stop; otherwise they run
with a 30-second commit interval until interrupted.
"""

from __future__ import annotations

import argparse

from plantpulse.session import build_session
from plantpulse.sources.topics import read_kafka, read_topic_stream
from plantpulse.streaming import jobs
from plantpulse.streaming.sinks import kafka_sink, upsert_sink


def _source(spark, where: str, kafka: str | None):
    if kafka:
        return read_kafka(spark, kafka, where)
    return read_topic_stream(spark, where)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plantpulse", description=__doc__.splitlines()[0])
    parser.add_argument("pipeline", choices=["uptimes", "counts", "all"])
    parser.add_argument("--source", help="topic of the chosen pipeline")
    parser.add_argument("--health-source", help="health-check topic (pipeline 'all')")
    parser.add_argument("--events-source", help="event topic (pipeline 'all')")
    parser.add_argument("--out", required=True, help="folder for sinks and checkpoints")
    parser.add_argument("--kafka", help="bootstrap servers; sources are then topic names")
    parser.add_argument("--to-kafka", action="store_true",
                        help="publish to the 'uptimes' and 'aggregate' topics instead of folders")
    parser.add_argument("--as-of", help="uptime end date (default: today in --zone)")
    parser.add_argument("--zone", default="UTC")
    parser.add_argument("--since", help="count only records stamped at or after this instant")
    parser.add_argument("--clock", choices=["record", "event"], default="record",
                        help="window records by record time or by the event time in the key")
    parser.add_argument("--once", action="store_true", help="process available input, then stop")
    parser.add_argument("--state-partitions", type=int,
                        help="shuffle and state partitions of a new checkpoint (default: session setting)")
    parser.add_argument("--replays", help="how long to remember record ids of health checks: 'exact' (for ever), "
                                          "'none' or a duration (default: none with --kafka, else exact)")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"plantpulse-{args.pipeline}")
    trigger = jobs.AVAILABLE_NOW if args.once else jobs.COMMIT_INTERVAL
    out = args.out.rstrip("/")
    started = []
    if args.pipeline in ("uptimes", "all"):
        src = _source(spark, args.source if args.pipeline == "uptimes" else args.health_source, args.kafka)
        uptimes = kafka_sink(args.kafka, "uptimes") if args.to_kafka else f"{out}/uptimes"
        started.append(jobs.start_uptime_job(src, uptimes, f"{out}/rejects",
                                             f"{out}/checkpoints/uptimes", as_of=args.as_of,
                                             zone=args.zone, trigger=trigger, name="uptimes",
                                             replays=args.replays or ("none" if args.kafka else "exact"),
                                             state_partitions=args.state_partitions))
    if args.pipeline in ("counts", "all"):
        src = _source(spark, args.source if args.pipeline == "counts" else args.events_source, args.kafka)
        aggregate = kafka_sink(args.kafka, "aggregate") if args.to_kafka else upsert_sink(f"{out}/aggregate", ["key"])
        started.append(jobs.start_window_count_job(src, aggregate, f"{out}/checkpoints/aggregate",
                                                   since=args.since, trigger=trigger, name="aggregate",
                                                   clock=args.clock,
                                                   state_partitions=args.state_partitions))
    for q in started:
        q.awaitTermination()


if __name__ == "__main__":
    main()
