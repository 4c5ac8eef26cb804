"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Those that score or classify documents preserve all input
columns and add their own, overwriting any with the same name. ``jobs`` applies the operators to
stored tables.
"""
