"""Batch jobs that compose operators over a store and handle writes and failure recovery."""
