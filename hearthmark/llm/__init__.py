"""Operators that turn a web crawl into language model training data. Nothing else in the library depends on them."""
