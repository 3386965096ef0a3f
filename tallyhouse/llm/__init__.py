"""Operators that prepare text corpora for language-model training.

Each module holds one operator. Nothing outside this subpackage imports it.
"""
