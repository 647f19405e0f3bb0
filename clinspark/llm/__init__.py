"""Preparing text corpora for language-model training: filters, duplicate removal, token counts and packing."""
