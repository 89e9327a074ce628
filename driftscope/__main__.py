"""Entry point for ``python -m driftscope`` and for ``spark-submit``."""

from driftscope.cli import main

if __name__ == "__main__":
    main()
