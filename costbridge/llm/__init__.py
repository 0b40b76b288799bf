"""Preparation of text, page and vector corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to the tables of a corpus folder.
"""
