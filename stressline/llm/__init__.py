"""Operators that prepare web text for training language models: filtering, deduplication,
decontamination, scoring and packing. Each takes and returns DataFrames."""
