"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and
then returns the current result, so it can be scheduled and safely interrupted at any time.
"""
