"""Inputs: table readers, generated tables, JSON records and Python generator resources."""
