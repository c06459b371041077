"""The entry point for ``python -m starloom`` and for ``spark-submit``."""

import sys

from starloom.cli import main
from starloom.session import configure_logging

if __name__ == "__main__":
    configure_logging()
    sys.exit(main())
