"""Operators that prepare text corpora for training: archives, filters, de-duplication, mixing, tokens."""
