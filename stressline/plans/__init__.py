"""Indicator, index, revision and diagnostic plans built from the operators."""
