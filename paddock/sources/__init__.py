"""Feed specifications and readers for landing files and raw feed tables."""
