"""Multi-step plans: the warehouse refresh and the per-query jobs."""
