"""DataFrame -> DataFrame transforms: habits, usage, data quality, history and analysis."""
