"""DataFrame -> DataFrame transforms: the platform's operators."""
