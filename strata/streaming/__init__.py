"""Structured Streaming jobs over files arriving in watched folders: running totals in
complete and update mode, row-wise appends, watermarked hourly windows, and the bike-share
status feed.  Every sink is idempotent per micro-batch and every job restarts from its
checkpoint."""
