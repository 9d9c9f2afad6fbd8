"""Text corpus preparation for language model training: cleaning, deduplication, scoring, packing.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""
