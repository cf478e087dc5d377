"""DataFrame -> DataFrame operators over the observation logs."""
