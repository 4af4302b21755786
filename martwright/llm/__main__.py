"""Run a training-data command: ``python -m martwright.llm --help``."""

import sys

from martwright.cli import main
from martwright.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
