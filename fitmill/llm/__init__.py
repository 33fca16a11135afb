"""Operators that turn a raw corpus into training data for language models.

Nothing else in fitmill imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and texts are always read in full.
- An operator that adds columns overwrites input columns with the same names and leaves all others unchanged.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires recomputation.
- All randomness is derived from row hashes, so results do not depend on input partitioning.
"""
