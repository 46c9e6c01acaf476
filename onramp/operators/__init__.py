"""Reusable DataFrame operators: ``DataFrame -> DataFrame`` functions."""
