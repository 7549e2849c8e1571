"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenization and packing.

Each operator is a function over DataFrames or columns; `jobs` applies them to the tables in a source folder.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
