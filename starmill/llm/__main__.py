"""Run one corpus job on a data directory and write its result as Parquet."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from starmill.catalog import get_module_jobs
from starmill.llm import jobs
from starmill.runtime import logger, temporary_scratch
from starmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmill.llm", description=__doc__)
    parser.add_argument("job", choices=sorted(get_module_jobs(jobs)))
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        get_module_jobs(jobs)[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
