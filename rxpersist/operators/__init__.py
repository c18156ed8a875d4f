"""DataFrame -> DataFrame steps of the persistence analysis."""
