"""Market metrics as DataFrame transformations.

They take typed tables, as returned by :func:`staylens.sources.tables.normalize_types`, and compose
with ``DataFrame.transform``.
"""
