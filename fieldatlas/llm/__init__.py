"""Prepare a text corpus for language model training: filter, deduplicate, search and pack.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. See the
README in this folder for their shared conventions and a guide to each operator.
"""
