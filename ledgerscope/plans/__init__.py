"""Whole jobs and one function per query, each taking (spark, table_folder)."""
