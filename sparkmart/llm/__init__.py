"""Preparation of text corpora for language models: deduplication, filtering, scoring and mixing.

Each module holds one operator that takes any DataFrame with an id and a text column; `queries` applies
them to a table folder's `documents`. Nothing else in the library imports this package.
"""
