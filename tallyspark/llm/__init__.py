"""Operators that prepare text corpora for training language models.

Each module holds one operator. They take and return Spark DataFrames, process every
row and every text whole, and run on storage and sessions that any cluster offers.
"""
