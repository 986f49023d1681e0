"""Batch jobs that write to the warehouse. Each can be rerun, even after an interruption, without duplicating rows."""
