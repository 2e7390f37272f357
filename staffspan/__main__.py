"""CLI entry point for ``python -m staffspan`` and ``spark-submit``."""

from staffspan.cli import main

if __name__ == "__main__":
    main()
