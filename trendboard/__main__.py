"""Entry point for ``python -m trendboard`` and for ``spark-submit``."""

from trendboard.cli import main

if __name__ == "__main__":
    main()
