"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or of chat turns);
``queries`` applies them to the tables of a data folder.
"""
