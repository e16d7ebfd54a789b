"""Data sources and sinks: listings, topics, the output folder and the warehouse."""
