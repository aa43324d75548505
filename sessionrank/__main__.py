"""Entry point for ``python -m sessionrank`` and ``spark-submit``."""

from sessionrank.cli import main

if __name__ == "__main__":
    main()
