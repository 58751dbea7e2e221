"""Training-data operators: deduplication, filtering, tokenising and packing of text corpora."""
