"""Preparation of text for training language models.

Sharding, licence notices, quality models and rules, deduplication by
passage, line and document, web archives, benchmark decontamination and
subword encoding.  Each module holds one operator that takes and returns
DataFrames; ``queries`` applies them to the tables of a folder.
"""
