"""Models fitted to the archive of readings."""
