"""Entry point for `python -m loglab` and `spark-submit`."""

from loglab.cli import main

if __name__ == "__main__":
    main()
