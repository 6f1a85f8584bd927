"""Entry point for `python -m featurelab` and for spark-submit."""

import sys

from featurelab.cli import main

if __name__ == "__main__":
    sys.exit(main())
