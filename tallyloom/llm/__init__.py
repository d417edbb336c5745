"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Operators read only the columns they specify, so other
columns can have any name. If a passthrough column has the same name as an output column, the output replaces it.
"""
