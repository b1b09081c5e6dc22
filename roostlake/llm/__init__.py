"""Preparation of text corpora for training language models.

Each module holds one operator over documents, web pages or vectors;
``catalog`` applies them with production settings to a folder of landed tables.
"""
