"""Structured Streaming jobs. Corrections can arrive arbitrarily late, so no job uses a watermark."""
