"""Run a corpus job from the command line."""

from tablewright.cli import main
from tablewright.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
