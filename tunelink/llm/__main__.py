"""CLI entry point: ``python -m tunelink.llm <query> <data folder> [--output <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from tunelink.cli import public_functions
from tunelink.llm import queries
from tunelink.session import create_session_builder


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = public_functions(queries)
    parser = argparse.ArgumentParser(
        "tunelink.llm", description="Run a query over a text corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else a few rows are shown"
    )
    parser.add_argument(
        "--model", help="the model to apply; a missing one is fitted and saved"
    )
    args = parser.parse_args(argv)
    query = queries_by_name[args.query]
    kwargs = {"model_path": args.model} if args.model else {}
    if kwargs.keys() - inspect.signature(query).parameters:
        parser.error(f"{args.query} has no model")
    result = query(
        create_session_builder("corpus").getOrCreate(), args.data_dir, **kwargs
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
