"""Run a corpus query: `python -m featurelab.llm <query> --data <folder> --output <folder>`."""

import argparse
from collections.abc import Sequence

from featurelab.llm import queries
from featurelab.session import build_session
from featurelab.sources import files

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_vectors,
        queries.token_totals,
        queries.exact_duplicates,
        queries.repeated_passages,
        queries.bpe_round_trip,
        queries.document_licences,
        queries.near_duplicates,
        queries.document_languages,
        queries.packed_sequences,
        queries.document_toxicity,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as Parquet. The output directory must not already exist."""
    parser = argparse.ArgumentParser(
        prog="featurelab.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "--data", required=True, help="a folder with the tables, as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder to write")
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
