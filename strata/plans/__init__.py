"""The product's workloads, each a plan of DataFrame operations.

``traffic``: per-phone traffic totals from raw tab-separated logs.
``text``: word counts, inverted indexes and corpus statistics.
``ratings``: segment and top-k questions over the viewer/movie/rating star.
``feed``: validating, loading and merging new ::-delimited rating files.
``model``: a matrix-factorisation rating model.
``star``: loading the star's text files into its declared tables.
``daily_traffic``: a table of daily traffic that is kept current as log files arrive.
``search``: ranked searches over a corpus from a stored word index.
``similar``: movies liked by the same viewers.
``copying``: listing, planning, copying and verifying folder trees.
"""
