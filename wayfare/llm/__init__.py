"""Preparing text corpora for language-model training: deduplication, filtering,
decontamination, mixing, sharding and token files."""
