"""Entry point for `python -m peershelf` and `spark-submit`."""

from peershelf.cli import main

if __name__ == "__main__":
    main()
