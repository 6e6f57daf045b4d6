"""Batch jobs that read from input paths and write their results to files or stored tables."""
