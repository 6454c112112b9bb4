"""Readers for landing files, their CSV records, and the datasets in a data directory."""
