"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) and
the report that applies it to a folder of tables. ``corpus_pipeline.py`` at the
top of the repository chains several of them into one cleaning run.
"""
