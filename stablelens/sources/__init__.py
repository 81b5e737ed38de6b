"""Sources of the stablecoin monitor."""
