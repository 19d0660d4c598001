"""Entry point for ``python -m shelfspark`` and for ``spark-submit``."""

import sys

from shelfspark.cli import main

sys.exit(main())
