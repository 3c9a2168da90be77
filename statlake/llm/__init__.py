"""Preparation of text corpora for language-model training.

Every operator is a function over DataFrames; the modules are named for what
they do.  Texts are always processed whole, and results cover every input
row whatever its key, size or number of copies.
"""
