"""Preparing text corpora for training language models.

Each module holds one operator over documents (or web pages); ``queries`` binds
them to the corpus tables. Nothing outside this package imports it.
"""
