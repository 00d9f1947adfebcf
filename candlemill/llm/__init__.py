"""Operators that turn a web-scale text corpus into training data. Nothing else in the library imports them."""
