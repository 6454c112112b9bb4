"""Data quality: profiling, cleaning metrics, quarantine and reconciliation."""
