"""Analysis jobs: each reads its tables from a folder of Parquet files and returns a DataFrame.

Jobs that also write results (Parquet, delimited text, GEXF, plot data) take an optional
``out_dir``; by default they write under :func:`tablescope.session.output_root`.
"""
