"""Run a corpus job from the command line: ``python -m quitanda.llm JOB --data-dir FOLDER``."""

import sys

from quitanda import cli
from quitanda.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(modules=[jobs]))
