"""Streaming and incremental jobs over a folder of arriving delivery files."""
