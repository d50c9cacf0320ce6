"""The entry point for ``python -m lendmill`` and ``spark-submit``."""

from lendmill.cli import main

if __name__ == "__main__":
    main()
