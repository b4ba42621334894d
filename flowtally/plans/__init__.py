"""Jobs and queries: operators composed over named input tables."""
