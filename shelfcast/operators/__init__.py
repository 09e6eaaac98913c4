"""DataFrame transformations used by jobs, streams and reports."""
