"""Preparation of language-model training data: duplicate removal, filters,
benchmark decontamination, tokenization, token files and sharding.

Each module holds one operator on DataFrames with a ``doc_id`` and a ``text``
column. ``jobs`` applies the operators to a folder of Parquet tables.
"""
