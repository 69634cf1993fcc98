"""Whole jobs over a folder of landed tables: one function ``name(spark, root)`` per query.

``root`` is the folder holding ``<table>.parquet`` datasets. Each function
returns a lazy DataFrame; nothing is collected.
"""
