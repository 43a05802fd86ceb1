"""sonicat: a music-catalog analytics engine built on Spark DataFrames.

It selects a genre's artists, walks the credit bridge to their albums and
tracks, enriches every track with audio features, popularity and release
year, publishes and ingests JSON record streams with Structured Streaming,
and reports release counts, yearly feature means and catalog health.
"""

__version__ = "0.1.0"
