"""Run a corpus job: ``python -m weatherframe.llm --help``."""

from weatherframe.cli import main
from weatherframe.llm import exports, jobs

if __name__ == "__main__":
    main(modules=(jobs, exports))
