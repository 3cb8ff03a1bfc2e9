"""Batch entry points. Each job reads DataFrames, writes tables, and is safe to rerun."""
