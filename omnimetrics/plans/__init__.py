"""Batch jobs built from the operators: sinks, the all-or-nothing refresh and incremental runs."""
