"""Array routines that run inside tasks, each on a bounded slice of a partition."""
