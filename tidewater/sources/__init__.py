"""Inputs: raw tables, the user topic (batch or stream) and the API fetcher."""
