"""Storage layer: tables, table history, the data lake layout and shared scratch space."""
