"""Operators that prepare a text corpus for training a language model.

Documents are rows with a `doc_id` and a `text`. `queries` applies each operator to a folder of
tables. Nothing else in the library depends on this package.
"""
