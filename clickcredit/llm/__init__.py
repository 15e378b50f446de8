"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator and a job of the form ``(spark, tables_dir)``
that applies it to a whole table of documents (doc_id, text, ...). Nothing
else in the library imports this subpackage.
"""
