"""Run a corpus job on a data directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm import jobs
from starmart.session import build_session

_JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.host_rule_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.packed_sequences,
    jobs.training_sequences,
    jobs.training_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
