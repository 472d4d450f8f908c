"""Preparing text corpora for training language models: selection, cleaning and packing."""
