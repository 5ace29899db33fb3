"""Batch jobs. Each job composes operators, writes to a given output directory, and is safe to rerun."""
