"""Run a corpus query on a data directory: ``python -m reliefledger.llm NAME --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reliefledger.llm import queries
from reliefledger.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.language_predictions,
    queries.personal_data_spans,
    queries.unigram_token_counts,
    queries.source_mix,
    queries.packed_sequences,
    queries.hilbert_shards,
    queries.nearest_embeddings,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "reliefledger.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    options = parser.parse_args(argv)
    queries_by_name[options.name](build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
