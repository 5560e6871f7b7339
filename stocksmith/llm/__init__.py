"""Preparation of text corpora for language-model training.

Operators take a DataFrame and return a DataFrame; `queries` applies each of them to a table folder.
"""
