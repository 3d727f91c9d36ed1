"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages); the
functions of :mod:`geopulse.llm.queries` run them over the tables of a folder.
"""
