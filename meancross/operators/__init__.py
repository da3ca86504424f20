"""Reusable DataFrame transformations: row, calendar and validity-interval windows, and temporal joins."""
