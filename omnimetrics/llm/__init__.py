"""Building and cleaning text corpora for training language models."""
