"""Preparing text corpora for language-model training: filtering, deduplication,
secret scanning, tokenising, packing, chat formatting and web archives."""
