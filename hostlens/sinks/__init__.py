"""Writers: published snapshots and round-trip-exact CSV exports."""
