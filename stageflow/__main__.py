"""CLI entry point for ``python -m stageflow`` and ``spark-submit``."""

from stageflow.cli import main

if __name__ == "__main__":
    main()
