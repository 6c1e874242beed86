"""Prepare text corpora for training: filtering, deduplication, privacy, mixing and tokenization."""
