"""Preparing text for language-model training: extraction, filtering, dedup, mixing and packing.

Nothing else in the library depends on this package.
"""
