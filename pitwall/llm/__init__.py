"""Preparing text corpora for training language models: cleaning, deduplication, mixing, packing.

Each module holds one operator with its own general interface, and a function of
``(spark, folder)`` that applies it to the tables of a folder.
"""
