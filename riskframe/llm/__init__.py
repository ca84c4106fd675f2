"""Corpus preparation for LLM training: extraction, filtering, deduplication, redaction, tokenization and packing.

The modules provide transformations that take DataFrames and column names; `jobs` runs each on a directory of tables.
Nothing else in riskframe depends on this package.
"""
