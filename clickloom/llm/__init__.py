"""Operators that turn crawled text into training data for language models.

Each module implements one DataFrame operator, and ``queries`` applies them to a data directory.
Nothing else in the package depends on this subpackage.
"""
