"""Counting and locating words in lines of text."""
