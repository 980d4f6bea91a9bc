"""DataFrame-to-DataFrame operators of the hourly jobs."""
