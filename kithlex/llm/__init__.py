"""Text preprocessing for language model training: extraction, filtering, deduplication, redaction and packing.

Nothing else in the library imports this package. Its operators process whole texts, so task memory scales with
the length of the longest text, not with the number of rows.
"""
