"""Batch job entry points that read inputs, run plans and write results. All can be rerun."""
