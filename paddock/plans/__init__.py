"""Whole jobs: each function takes a SparkSession and a folder of input tables."""
