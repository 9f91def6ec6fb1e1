"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, rows with a null ID are dropped because results could not
reference them, text is never truncated, empty input produces empty output, and all other columns
are ignored regardless of their names.

The rest of the library does not depend on this package.
"""
