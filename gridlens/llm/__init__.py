"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents, benchmark items or
conversations, with a ``*_job(spark, data_dir)`` function that reads the landed
tables and returns the operator's full result.
"""
