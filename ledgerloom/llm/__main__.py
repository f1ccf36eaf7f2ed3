"""Apply one corpus operator, with its production settings, to a folder of documents and store the result."""

import argparse
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.plans.scratch import scratch_scope
from ledgerloom.session import build_session

_QUERIES = (
    queries.rule_verdicts,
    queries.perplexity_verdicts,
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_digests,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in _QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument(
            "data_dir",
            help="the folder with documents.parquet and, to learn from, labels.parquet",
        )
        command.add_argument("target", help="a new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(build_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
