"""Order analytics for an online marketplace on Spark: load, model, test and report."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
