"""Preparing text for training language models: cleaning, filtering, de-duplicating and mixing.

Each module holds one operation on a table of documents (or pages, or vectors). The functions that
take DataFrames work on any source; the ``run_*`` functions read the Parquet tables of a folder.
"""
