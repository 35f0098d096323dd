"""Operators that prepare text corpora: filtering, deduplication, mixing, encoding and packing.

Each module holds one operator with its general interface, and a function
`(spark, data_dir) -> DataFrame` that applies it to the tables of a folder.
"""
