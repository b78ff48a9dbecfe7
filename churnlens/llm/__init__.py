"""Preparing text corpora for training language models: quality, duplicates, mixing, shards."""
