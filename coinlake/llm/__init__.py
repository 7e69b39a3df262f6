"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages; ``jobs``
holds the ready-made jobs that read a data folder.
"""
