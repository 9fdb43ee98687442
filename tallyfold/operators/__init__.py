"""DataFrame -> DataFrame operators of the comment, usage and app-store jobs."""
