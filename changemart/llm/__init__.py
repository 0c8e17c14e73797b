"""Preparing text, page and vector collections for language-model training.

Each module holds one operator that takes and returns DataFrames: quality
filtering, near-duplicate grouping, personal data, source mixing, tokenising,
nearest neighbours, exact top-k search, page text, language and url filters.
``queries`` applies them to a folder of tables.
"""
