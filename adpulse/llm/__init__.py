"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
