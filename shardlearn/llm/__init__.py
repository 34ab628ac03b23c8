"""Text preprocessing for language models: deduplication, filters, archives, source mixing and tokenisation."""
