"""Text preparation for language model training: filtering, deduplication, tokenization, packing, search and archives."""
