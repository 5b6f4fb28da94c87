"""Jobs: the operators wired to storage zones, the catalog and the session."""
