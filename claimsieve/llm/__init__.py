"""Operators that prepare text, pages, chats and vectors for model training."""
