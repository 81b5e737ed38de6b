"""Streaming of the stablecoin monitor."""
