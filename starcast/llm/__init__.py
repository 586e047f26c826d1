"""Operators that prepare a corpus of documents for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, other columns are ignored, and empty input gives an empty result.
Operators that add columns overwrite any input column of the same name.
"""
