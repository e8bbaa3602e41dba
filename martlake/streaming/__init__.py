"""Structured Streaming forms of the log loaders and the ad-click job."""
