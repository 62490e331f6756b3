"""Operators that prepare language-model training data at corpus scale.

Each module holds one operator over a table of documents (or vectors);
``jobs`` applies them to stored tables. Nothing else in the library imports
this subpackage.
"""
