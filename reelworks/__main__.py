"""Entry point for ``python -m reelworks`` and ``spark-submit reelworks/__main__.py``."""

import sys

from reelworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
