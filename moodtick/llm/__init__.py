"""Preparing text corpora for language-model training: filtering, deduplication, scoring and packing.

Each module holds one operator over DataFrames with the columns it names; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this package.
"""
