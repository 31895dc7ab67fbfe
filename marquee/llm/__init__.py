"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface: a function that takes DataFrames and
returns a DataFrame.  ``queries`` applies them to a folder of tables with production parameters.
Nothing outside this subpackage imports it.
"""
