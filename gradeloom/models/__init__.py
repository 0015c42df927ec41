"""Model fitting. Observations and all per-person data stay on the executors."""
