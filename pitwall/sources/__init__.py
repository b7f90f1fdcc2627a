"""Readers for the three raw forms (extract, API responses, topic messages) and the warehouse."""
