"""Reports and searches.

Each module defines its analyses as DataFrame transformations, followed by entry points with the
signature ``(spark, data_dir)`` that apply them to the tables in a directory.
"""
