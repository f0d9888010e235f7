"""Run a job: `python -m deedwatch --help`, or pass this file to spark-submit."""

from deedwatch.cli import main

if __name__ == "__main__":
    main()
