"""CLI entry point for ``python -m casemill`` and ``spark-submit``."""

from casemill.cli import main

if __name__ == "__main__":
    main()
