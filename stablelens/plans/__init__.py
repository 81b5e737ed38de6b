"""Plans of the stablecoin monitor."""
