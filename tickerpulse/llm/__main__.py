"""Apply a corpus operator to the tables of a data folder."""

import argparse
from collections.abc import Sequence

from tickerpulse.llm import queries
from tickerpulse.session import build_session

JOBS = (
    queries.page_articles,
    queries.quality_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.source_mix,
    queries.formatted_chats,
    queries.piece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, master, output = (options.pop(name) for name in ("job", "master", "output"))
    result_df = job(build_session(master), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tickerpulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are printed",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        if job is queries.secret_findings:
            subparser.add_argument(
                "--ledger",
                dest="ledger_dir",
                help="the folder that records what was scanned",
            )
    return parser


if __name__ == "__main__":
    main()
