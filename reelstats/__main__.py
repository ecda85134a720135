"""Entry point for ``python -m reelstats`` and for ``spark-submit``."""

from reelstats.cli import main

if __name__ == "__main__":
    main()
