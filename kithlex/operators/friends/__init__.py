"""Mutual friends and recommendations from friend lists."""
