"""Entry point for ``python -m rainfare`` and for ``spark-submit``."""

import sys

from rainfare.cli import main

sys.exit(main())
