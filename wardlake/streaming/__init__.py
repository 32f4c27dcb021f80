"""Structured Streaming jobs that keep the lake, staging and marts fresh between yearly runs.

Request versions may arrive days or years late, so no job uses a watermark or drops late data.
"""
