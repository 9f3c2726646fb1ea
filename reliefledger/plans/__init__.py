"""Batch jobs that build and maintain a warehouse."""
