"""Readers, landing-file helpers and the executor-side fetcher."""
