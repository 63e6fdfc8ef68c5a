"""Run a corpus job over a folder that holds documents.parquet and, for decontamination, benchmark.parquet."""

import argparse
import inspect
from collections.abc import Sequence

from cellmeter.llm import queries
from cellmeter.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.template_line_dedup,
    queries.near_duplicate_groups,
    queries.passage_dedup,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.training_sequences,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, and write its result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m cellmeter.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the tables"
        )
        job_parser.add_argument("--output", help="a new Parquet folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(f"cellmeter {args.job.__name__}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
