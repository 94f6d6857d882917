"""Runnable jobs: each takes a Spark session and the folder of a raw extract and returns a DataFrame."""
