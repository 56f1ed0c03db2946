"""Readers for the input tables and the partitioned summary store."""
