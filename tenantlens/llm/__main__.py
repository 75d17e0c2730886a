"""Run a corpus job: `python -m tenantlens.llm --help`."""

import sys

from tenantlens.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
