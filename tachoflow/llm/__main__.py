"""Run one corpus job: `python -m tachoflow.llm JOB --data FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from tachoflow.llm import jobs
from tachoflow.session import build_session

JOBS = [
    jobs.token_counts,
    jobs.language_model_scores,
    jobs.quality_scores,
    jobs.shard_manifest,
    jobs.license_report,
    jobs.line_dedup_report,
    jobs.near_duplicate_groups,
    jobs.benchmark_overlaps,
    jobs.packing_manifest,
    jobs.nearest_neighbours,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tachoflow.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        job_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        job_parser.add_argument(
            "--master", help="such as local[*]; not needed under spark-submit"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result = options.job(build_session(options.master), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
