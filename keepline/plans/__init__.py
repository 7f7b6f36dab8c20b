"""Batch jobs. Each takes input and output paths and publishes its output atomically."""
