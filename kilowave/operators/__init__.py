"""Relational operators of the pipeline, each a DataFrame-to-DataFrame function."""
