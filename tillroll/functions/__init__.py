"""Column-level helpers: exact decimal arithmetic, dates, keys and time-series windows."""
