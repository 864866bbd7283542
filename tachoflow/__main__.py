"""Entry point for `python -m tachoflow` and for `spark-submit`."""

from tachoflow.cli import main

if __name__ == "__main__":
    main()
