"""Entry point for ``python -m tuneloom`` and for spark-submit."""

from tuneloom.cli import main

if __name__ == "__main__":
    main()
