"""Readers and writers: table folders, extract lines, GeoJSON, API responses, CSV."""
