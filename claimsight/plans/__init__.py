"""Jobs: table-level entry points that read the claim tables and run operators.

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame (or writes its outputs and returns a summary).
"""
