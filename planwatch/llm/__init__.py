"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or conversations);
``queries`` applies them with their standard parameters to whole tables.
Nothing else in the package depends on this subpackage.
"""
