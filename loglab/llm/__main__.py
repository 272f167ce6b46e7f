"""Run a corpus query from the command line: `python -m loglab.llm NAME --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loglab.llm import queries
from loglab.session import session_builder

QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.balanced_shards,
    queries.token_alignment,
    queries.whitened_embeddings,
    queries.main_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"  {name:22}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="loglab.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        session_builder("loglab-llm").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
