"""Training-corpus operators: filter, de-duplicate, format, shard and pack text.

Each module holds one operator on DataFrames; ``jobs`` runs them over the
tables in a folder.
"""
