"""Operators that prepare web text, pages and vectors for language-model training."""
