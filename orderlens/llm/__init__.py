"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` holds
thin jobs that apply the operators to the ``documents`` table.  Nothing else
in the package depends on this subpackage.
"""
