"""Run one operator on its input table in a data folder and write the result as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridewait.llm import queries
from ridewait.session import RECOMMENDED_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query in the current or a new Spark session."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(
        prog="python -m ridewait.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("ridewait")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    jobs[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
