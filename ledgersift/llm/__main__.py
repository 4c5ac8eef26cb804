"""Apply one corpus operator to a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from ledgersift import catalog
from ledgersift.llm import jobs
from ledgersift.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.quality_rule_verdicts,
    jobs.quality_scores,
    jobs.common_line_removal,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.training_sequences,
    jobs.formatted_conversations,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = ArgumentParser(prog="ledgersift.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=catalog.get_job_description(job)
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument("result", help="a new folder for the result")
        if catalog.has_parameter(job, "output_dir"):
            command.add_argument(
                "output_dir", help="the folder for the files that the job writes"
            )
        if catalog.has_parameter(job, "tokenizer_file"):
            command.add_argument(
                "--tokenizer-file", help="instead of the one in TOKENIZER_DIR"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
