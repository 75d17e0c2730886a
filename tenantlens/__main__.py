"""Entry point for `python -m tenantlens` and for `spark-submit`."""

import sys

from tenantlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
