"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of texts, pages or conversations.
Nothing outside this package imports it.
"""
