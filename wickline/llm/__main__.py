"""CLI entry point for the corpus jobs."""

from wickline import llm
from wickline.cli import main
from wickline.jobs import all_jobs

if __name__ == "__main__":
    main(jobs=all_jobs([llm]))
