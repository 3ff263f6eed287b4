"""Batch jobs that combine operators and sources to build and maintain the warehouse."""
