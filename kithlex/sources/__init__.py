"""Readers and writers for input tables, text files, stored tables and scratch space."""
