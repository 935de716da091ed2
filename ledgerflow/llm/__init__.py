"""Prepare web text for language model training: extract, filter, deduplicate and pack.

The rest of the library does not depend on this package.
"""
