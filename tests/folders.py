"""Where the tests find their tables."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    """The folder of one size of the tables, such as sf0.01."""
    return os.path.join(DATA_DIR, sf)
