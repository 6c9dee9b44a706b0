"""Entry point for ``python -m ordersift`` and for ``spark-submit``."""

import sys

from ordersift.cli import main

sys.exit(main())
