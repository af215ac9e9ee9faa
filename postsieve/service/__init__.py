"""Suppression service integration: clients, retries and rate limiting."""
