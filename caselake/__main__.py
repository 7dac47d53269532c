"""Entry point for ``python -m caselake`` and for ``spark-submit``."""

from caselake.cli import main

if __name__ == "__main__":
    main()
