"""Continuous curation and verification over arriving files."""
