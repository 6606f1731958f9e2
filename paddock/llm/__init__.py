"""Preparation of text corpora for language-model training: filters, links, scores, archives and packing."""
