"""Entry point for ``python -m barspark`` and ``spark-submit``."""

from barspark.cli import main

if __name__ == "__main__":
    main()
