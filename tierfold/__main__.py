"""Entry point for ``python -m tierfold``, also usable as the ``spark-submit`` application file."""

import sys

from tierfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
