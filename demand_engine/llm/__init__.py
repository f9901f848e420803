"""Operators for preparing language-model training data from web-scale text."""
