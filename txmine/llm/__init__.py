"""Preparation of training text: duplicate removal, filters, scoring and
tokenization over whole corpora. Nothing else in the library imports it."""
