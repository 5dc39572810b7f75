"""Command line of the stream jobs, for ``spark-submit``.

    spark-submit skytrace/launch.py --mode alerts --source /landed/messages --output /tables/alerts --checkpoint /state/alerts

``--source`` is a folder of landed message files, or ``kafka:SERVERS/TOPIC``.
"""

from __future__ import annotations

import argparse

from skytrace.session import build_session
from skytrace.sources.dimension import read_country_csv
from skytrace.sources.messages import kafka_message_stream, stream_message_folder
from skytrace.streaming.jobs import run_to_end
from skytrace.streaming.modes import MODES, start_mode


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Run one stream job over the aircraft-state messages.")
    parser.add_argument("--mode", choices=MODES, required=True)
    parser.add_argument("--source", required=True, help="folder of landed messages, or kafka:SERVERS/TOPIC")
    parser.add_argument("--output", required=True, help="folder of the table that the job writes")
    parser.add_argument("--checkpoint", required=True, help="folder of the job's progress; a restart needs the same one")
    parser.add_argument("--countries", help="CSV file of country, region and continent, for enriched-summary")
    parser.add_argument("--available-now", action="store_true", help="stop once the messages present at the start are done")
    parser.add_argument("--max-files", type=int, help="landed files in one micro-batch, at most")
    return parser


def main(argv: list[str] | None = None) -> None:
    options = arguments().parse_args(argv)
    spark = build_session(f"skytrace-{options.mode}")
    if options.source.startswith("kafka:"):
        servers, _, topic = options.source.removeprefix("kafka:").rpartition("/")
        messages = kafka_message_stream(spark, servers, topic)
    else:
        messages = stream_message_folder(spark, options.source, options.max_files)
    countries = (lambda: read_country_csv(spark, options.countries)) if options.countries else None
    query = start_mode(options.mode, messages, options.output, options.checkpoint, countries, options.available_now)
    run_to_end(query)


if __name__ == "__main__":
    main()
