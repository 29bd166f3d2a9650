"""Entry point for `python -m chaintrail` and `spark-submit`."""

import sys

from chaintrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
