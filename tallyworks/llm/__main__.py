"""Entry point for `python -m tallyworks.llm` and for `spark-submit`."""

import sys

from tallyworks.cli import main
from tallyworks.llm.cli import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
