"""Structured Streaming forms of the daily counts, rankings and ingest.

A day closes when arrival time (``logged_at``) passes its run cutoff, D + 1 at
01:00 UTC: rows of D that land later are late and go to a side output. Counts
are kept in checkpointed state per (day, advertiser, product) and emitted
once, when the watermark on ``logged_at`` passes the day's cutoff.
"""
