"""Preparing text corpora for language-model training.

Operators that score, deduplicate, mix and pack documents. Each module holds
one operator over plain DataFrames; ``queries`` applies them to the
``documents``, ``pages``, ``labels`` and ``embeddings`` tables of a folder.
"""
