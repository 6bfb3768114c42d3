"""Input schemas, readers for landed reports, and job output tables."""
