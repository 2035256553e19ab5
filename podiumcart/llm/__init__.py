"""Preparing text for language models: filters, near copies, mixing, tokens, scores and search."""
