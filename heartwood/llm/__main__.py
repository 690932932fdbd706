"""CLI for the corpus jobs: ``python -m heartwood.llm <job> <data_dir> [options]``."""

from heartwood.cli import main
from heartwood.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs={job.__name__: job for job in JOBS}))
