"""DataFrame -> DataFrame operators of the planning computation."""
