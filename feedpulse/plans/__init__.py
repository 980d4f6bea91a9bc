"""Jobs that read, transform and write the stored tables."""
