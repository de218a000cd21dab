"""DataFrame -> DataFrame operators of the housing pipeline."""
