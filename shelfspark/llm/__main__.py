"""``python -m shelfspark.llm COMMAND INPUT [OUTPUT] [options]``."""

import sys

from shelfspark.catalog import discover_commands
from shelfspark.cli import main
from shelfspark.llm import queries

sys.exit(main(offered=discover_commands(queries), program="shelfspark.llm"))
