"""Operators that prepare text corpora, chats, pages and vectors for model training."""
