"""Preparing text corpora for language-model training.

Each module holds one operator that works on whole document, conversation or
benchmark tables; ``jobs`` applies them to a folder of tables. Nothing else in
the library imports this package.
"""
