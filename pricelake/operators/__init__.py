"""Relational operators of the price domain, each a function of DataFrames."""
