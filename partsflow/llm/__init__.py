"""Operators for preparing language-model training data: scoring, filtering, matching, packing and formatting of texts."""
