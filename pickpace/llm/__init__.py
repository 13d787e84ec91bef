"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; :mod:`pickpace.llm.queries` applies each to a folder of tables. This package
uses the library's general helpers, and nothing else in the library depends on it.
"""
