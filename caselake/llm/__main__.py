"""Entry point for ``python -m caselake.llm``, which runs the corpus jobs."""

from caselake.cli import build_job_parser, run_command
from caselake.llm import jobs

if __name__ == "__main__":
    run_command(
        build_job_parser("caselake.llm", "Training-corpus jobs on Spark.", jobs)
    )
