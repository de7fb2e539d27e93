"""Preparation of text corpora and embeddings for training language models.

Each module holds one operator on DataFrames; ``run_*`` functions apply an operator to whole
source tables. Nothing else in the library imports this subpackage.
"""
