"""Run a corpus query on a folder of Parquet tables."""

from __future__ import annotations

import argparse

from tickwarden.llm.queries import QUERIES
from tickwarden.session import start_session


def main() -> None:
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "tickwarden.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents, labels, benchmark and pages",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    args = parser.parse_args()
    with start_session(f"tickwarden {args.name}") as spark:
        result = QUERIES[args.name](spark, args.tables)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
