"""Text preparation for language models: filtering, deduplication, tokenization, packing, search."""
