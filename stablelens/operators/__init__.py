"""Operators of the stablecoin monitor."""
