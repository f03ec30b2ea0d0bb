"""Preparation of text and embedding corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
thin job ``job(spark, source_dir)`` that applies it to the whole ``documents``
or ``embeddings`` table of a folder.  Nothing else in the library imports this
subpackage.
"""
