"""Run one corpus operator over a folder of Parquet tables, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session

COMMANDS = (
    queries.embedding_duplicates,
    queries.document_fingerprints,
    queries.toxicity_scores,
    queries.text_duplicates,
    queries.license_findings,
    queries.url_verdicts,
    queries.secret_findings,
    queries.source_mix,
    queries.language_predictions,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
