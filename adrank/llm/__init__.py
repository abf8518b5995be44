"""Operators that prepare text for language-model training, over tables of documents, pages and conversations."""
