"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator with a general interface and one job function
taking ``(spark, root)``, where ``root`` holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as ``<root>/<table>.parquet``. Nothing outside
this package depends on it.
"""
