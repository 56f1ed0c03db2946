"""Preparation of text corpora for training: cleaning, de-duplication, scoring, search.

Every module holds one operator with a general interface (DataFrames in, DataFrames out)
and the job that applies it to a folder of tables.
"""
