"""LLM training data preparation: extraction, filtering, deduplication, formatting and packing.

Nothing else in the library depends on this subpackage.
"""
