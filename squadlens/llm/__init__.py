"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, fingerprints, tokenization and packing.

Every operator takes a DataFrame with a ``doc_id`` and a ``text`` column (extra columns
are allowed) and returns a DataFrame; nothing passes whole through Spark's driver.
"""
