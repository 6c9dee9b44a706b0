"""Matching beyond exact deduplication: misspelled names, linked customers and re-uploaded files."""
