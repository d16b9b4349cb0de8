"""Text preprocessing for LLM training: filtering, deduplication, redaction, mixing, formatting and packing.

Operators are DataFrame transformations. ``queries`` applies each of them to a directory of Parquet tables. Nothing else
in the library depends on this subpackage.
"""
