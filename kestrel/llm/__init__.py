"""Operators for preparing language-model training data from document, page and label tables."""
