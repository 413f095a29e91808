"""Cleaning, filtering, grouping and encoding of text corpora for language-model training."""
