"""Command-line interface for the corpus jobs: ``python -m starcast.llm JOB INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import build_session
from starcast.sources.table import Output

JOBS = (
    queries.document_languages,
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.fingerprint_classes,
    queries.filter_interactions,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.sentence_pieces,
    queries.packed_sequences,
    queries.token_file_export,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, writing its result to ``OUTPUT/JOB`` and any files to ``OUTPUT/JOB_files``."""
    parser = argparse.ArgumentParser(prog="starcast.llm")
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="folder of tables")
        subparser.add_argument("output", help="folder for the result")
    args = parser.parse_args(argv)

    spark = build_session(f"starcast {args.name}")
    writes_files = "output_dir" in inspect.signature(args.job).parameters
    output_dirs = [f"{args.output}/{args.name}_files"] if writes_files else []
    result = args.job(spark, args.input, *output_dirs)
    Output(spark, args.output).table(args.name).replace(result).show(truncate=60)


if __name__ == "__main__":
    main()
