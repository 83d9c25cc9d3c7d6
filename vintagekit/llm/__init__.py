"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) or of
vectors, and returns a DataFrame. ``queries`` holds one ready-made job per
operator over a folder of tables.
"""
