"""Entry point for ``python -m cellmeter`` and ``spark-submit``."""

import sys

from cellmeter.cli import main

sys.exit(main())
