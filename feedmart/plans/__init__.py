"""Composite dataflows: trade cleaning, summaries and loads, match cleaning and loads, replication."""
