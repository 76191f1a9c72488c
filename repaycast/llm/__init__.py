"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin
job that applies it to a folder of corpus tables.
"""
