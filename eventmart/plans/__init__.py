"""Composed plans: reports over raw records and the mart, and the daily load jobs."""
