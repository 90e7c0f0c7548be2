"""Streaming jobs over landing folders: current-state tables, hourly counts, landing filters and daily sales."""
