"""Preparing text corpora for training language models.

Each module holds one operator over documents, pages or vectors, with its own
parameters; :mod:`pricetide.llm.jobs` applies them to a folder of tables.
Nothing else in the library imports this package.
"""
