"""tablescope: exploratory analysis of large tables of named numeric measurements on Spark.

Every operator takes and returns Spark DataFrames, so the data stays distributed and
Catalyst plans the work.  The sub-packages are:

* ``sources``    - delimited text, Parquet, JDBC and GEXF / plot-data sinks
* ``functions``  - column expressions (rounding, strict time parsing, interpolation, distances)
* ``operators``  - projections, row numbering, statistics, k-means, neighbour search, graphs
* ``plans``      - the analysis jobs built from those operators, reading tables from a folder
* ``streaming``  - the continuous versions of the ingest and light-curve summary jobs
"""

__version__ = "0.1.0"
