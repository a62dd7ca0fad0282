"""CLI entry point for ``python -m ridewait`` and ``spark-submit``."""

from ridewait.cli import main

if __name__ == "__main__":
    main()
