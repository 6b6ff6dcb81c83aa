"""Edition loading, the versioned store and the query jobs."""
