"""Operators that prepare training text: language, duplicates, leaks, scores, packing and storage of token ids."""
