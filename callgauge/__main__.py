"""Run a job: `python -m callgauge JOB ...`."""

from callgauge.cli import main

if __name__ == "__main__":
    main()
