"""Operators that analyze the global structure of the friend graph."""
