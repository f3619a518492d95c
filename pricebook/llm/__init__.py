"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents (or conversations)
as DataFrame functions; :mod:`pricebook.llm.queries` applies them to the
tables of a data folder.
"""
