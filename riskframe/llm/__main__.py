"""Run one corpus job and write its output: `python -m riskframe.llm JOB --data FOLDER --out FOLDER`."""

import argparse
from collections.abc import Sequence

from riskframe.llm import jobs
from riskframe.session import build_session
from riskframe.sources.outputs import Outputs

JOBS = (
    jobs.page_articles,
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.pseudonymised_documents,
    jobs.secret_report,
    jobs.token_round_trip,
    jobs.packing_layout,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="riskframe.llm", description="Corpus preparation jobs for Spark."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--out", required=True, help="folder for the result")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    Outputs(spark, options.out).write(
        options.job, jobs_by_name[options.job](spark, options.data)
    ).show(truncate=40)


if __name__ == "__main__":
    main()
