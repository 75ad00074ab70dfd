"""Operators over DataFrames: version precedence, balance segments, aging sweeps and checks."""
