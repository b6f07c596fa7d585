"""CLI entry point for ``python -m parcelcast`` and ``spark-submit``."""

import sys

from parcelcast.cli import main

sys.exit(main())
