"""Operators that prepare text, web pages, conversations and vectors as training data."""
