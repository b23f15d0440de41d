"""CLI entry point for ``python -m reelmill`` and ``spark-submit reelmill/__main__.py``."""

import sys

from reelmill.cli import main

sys.exit(main())
