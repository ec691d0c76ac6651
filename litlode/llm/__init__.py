"""Prepare training data for language models: filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Those that add columns preserve all input rows and columns, and
overwrite any existing column of the same name. Null text is always treated as an empty string, long texts
are never truncated, and empty input produces empty output.
"""
