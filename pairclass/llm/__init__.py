"""Training-data operators: archives, near-duplicates, tokens, language, packing and vector search."""
