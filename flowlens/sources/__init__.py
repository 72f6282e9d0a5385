"""Readers and writers for the event logs and the tables derived from them."""
