"""Run a corpus operator on a snapshot: ``python -m starloom.llm --help``."""

from starloom.catalog import main
from starloom.llm.queries import QUERIES
from starloom.session import configure_logging

if __name__ == "__main__":
    configure_logging()
    main(queries=QUERIES)
