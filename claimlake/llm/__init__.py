"""Training corpus preparation: text extraction, filtering, deduplication, tokenization and packing."""
