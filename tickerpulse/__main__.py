"""Entry point for `python -m tickerpulse` and `spark-submit`."""

from tickerpulse.cli import main

if __name__ == "__main__":
    main()
