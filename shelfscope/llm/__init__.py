"""Preparation of text corpora for language-model training: filters, duplicate removal, mixing and tokens."""
