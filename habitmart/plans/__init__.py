"""Jobs: read snapshots, build extracts, publish the mart, refresh it incrementally."""
