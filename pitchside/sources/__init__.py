"""Readers and writers: explicit schemas, stored seasons, CSV exports, the JSON feed and result tables."""
