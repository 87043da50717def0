"""Preparing text, web pages and vectors for language-model training, on Spark.

Each module holds one operator: DataFrames in, DataFrames out.  ``queries`` applies them to
whole tables (``documents``, ``pages``, ``embeddings``, ``labels``) in a folder.  Nothing
else in the library imports this subpackage.
"""
