"""tessera: DataFrame operators and jobs for batch, graph, streaming, text and model work on Spark.

The package is organised by what the code is for:

- ``sources``: readers and writers for text, delimited, JSON and Parquet files, nested feeds,
  file listings, tagged-sentence files and word-vector files.
- ``functions``: Column expressions (dates, distances, JSON, text normalisation, vectors, hashing).
- ``operators``: DataFrame-to-DataFrame operators (relational, graph, text, features, models, evaluation).
- ``streaming``: Structured Streaming sources, windowed counts, topic publishing and run helpers.
- ``plans``: the named jobs, each binding operators to the tables of one folder.
- ``jobs``: command-line entry points that take input and output locations.
"""

__version__ = "0.1.0"
