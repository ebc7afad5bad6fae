"""Prepare text for language models: filter, deduplicate, decontaminate, format and tokenize."""
