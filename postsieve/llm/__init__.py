"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``text`` column and, where document order matters, an integer ``doc_id``. Operators that
add columns overwrite existing columns of the same name and pass all others through. Empty input always produces
empty output. Nothing outside this subpackage depends on it.
"""
