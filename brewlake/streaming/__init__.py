"""Structured Streaming versions of the landing, silver, gold and paging-monitor jobs.

Each stream keeps its progress in a checkpoint folder, so a stopped query restarts from
where it left off, and maintains Parquet tables whose end state equals the batch job's.
"""
