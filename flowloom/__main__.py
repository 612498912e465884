"""Entry point for ``python -m flowloom`` and ``spark-submit``."""

import sys

from flowloom.cli import main

sys.exit(main())
