"""Command-line entry point: ``python -m stageflow.llm JOB DATA_DIR [options]``."""

from stageflow.cli import main
from stageflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
