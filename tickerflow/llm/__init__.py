"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents (or vectors):
filters, deduplication, tokenisation, packing, search and classifiers.
``jobs`` applies them to the landed tables. Nothing else in the library
imports this subpackage.
"""
