"""General DataFrame operators the named jobs are composed of."""
