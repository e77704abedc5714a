"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames and,
at its end, the job that applies it to a folder of tables.
"""
