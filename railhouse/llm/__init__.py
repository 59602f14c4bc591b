"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents or web pages, written
so that it runs as Spark jobs over any number of rows, and beside it the job
``*_job(spark, source_dir)`` that applies it to a source folder.
"""
