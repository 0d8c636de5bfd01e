"""Entry point for ``python -m garoa`` and ``spark-submit``."""

from garoa.cli import main

if __name__ == "__main__":
    main()
