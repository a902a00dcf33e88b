"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages; ``queries`` applies
them to whole tables. Nothing outside this subpackage imports it.
"""
