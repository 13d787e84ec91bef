"""Order-fulfilment analytics on Spark, for retailers that ship from stores and offer click-and-collect.

Most jobs come as a pair of functions: ``name(spark, folder, ...)`` reads an extract from a folder, and
``build_name(...)`` does the same work on an :class:`Extract` or on DataFrames that the caller already has.
"""

from pickpace.session import build_session
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable

__all__ = ["Extract", "StoredTable", "build_session"]
