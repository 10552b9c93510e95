"""Readers of raw feeds and of the lake's layers, and the writers that land them."""
