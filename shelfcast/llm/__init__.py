"""Operators for preparing language-model training data: language
identification, near-duplicate and repeated-text removal, quality scoring,
licence scans, source mixing, packing, web archives and vector search."""
