"""Whole jobs: report runs, incremental refresh and the per-query job entry points."""
