"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the raw tables (one
Parquet file per table, named after the table), builds one lazy DataFrame
plan and returns its result; jobs whose purpose is to store a table write
it first and return it read back.
"""
