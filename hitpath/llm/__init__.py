"""Operators that prepare text corpora for training language models.

Every module holds one operator: near-duplicate joins, quality scoring, license scans,
benchmark decontamination, personal data, piece encoding, web archives, line
deduplication, quality rules and token files. ``queries`` applies them to a folder of tables.
"""
