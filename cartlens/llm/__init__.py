"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames; ``cartlens.llm.jobs`` applies each of
them to a folder of tables.  Nothing else in the library imports this package.
"""
