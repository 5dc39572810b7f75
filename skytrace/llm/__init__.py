"""Corpus preparation for language-model training: filtering, deduplication, privacy, packing and sharding.

Each module holds one operator that takes a DataFrame and returns a DataFrame.
:mod:`skytrace.llm.queries` applies every operator to the tables of a folder.
Nothing else in the library imports this package.
"""
