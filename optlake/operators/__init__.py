"""DataFrame -> DataFrame operators over the stored and landed tables."""
