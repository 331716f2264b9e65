"""Entry point for ``python -m hoopstats`` and ``spark-submit``."""

import sys

from hoopstats.cli import main

sys.exit(main())
