"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables.  Text work inside tasks runs on Arrow batches.
"""
