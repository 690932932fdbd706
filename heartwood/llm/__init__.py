"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

The operators take and return DataFrames; ``jobs`` applies each to a table in an input directory. Nothing else in the
library imports this package.
"""
