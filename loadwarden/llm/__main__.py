"""Run a corpus job: ``python -m loadwarden.llm JOB DATA_DIR [options]``."""

from loadwarden.cli import main
from loadwarden.llm import jobs

if __name__ == "__main__":
    main(None, jobs.__name__)
