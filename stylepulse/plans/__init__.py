"""Named queries and the jobs that store tables and extracts."""
