"""Preparation of large text corpora for training language models: web archives,
filters, de-duplication, redaction, decontamination, search and mixing."""
