"""Structured Streaming jobs: fact tables kept current from arriving files,
hourly volumes corrected by later versions, and outlier alerts on arrival."""
