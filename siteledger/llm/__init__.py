"""Operators that prepare text corpora, conversations and embeddings for language-model training.

Nothing else in the library depends on this package.
"""
