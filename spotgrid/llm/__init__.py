"""Operators for building training corpora: filtering, deduplication, mixing,
tokenising, archiving and vector search, each a function over DataFrames."""
