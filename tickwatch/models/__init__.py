"""Models fitted to historical data. Those that take a `split` train only on data before it."""
