"""Reusable DataFrame operators: ordered numbering and fill, row frames, top-N,
period totals, time-valid joins, bundle splitting and ML feature preparation."""
