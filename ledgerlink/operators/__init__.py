"""DataFrame -> DataFrame steps of the tie-out and its controls."""
