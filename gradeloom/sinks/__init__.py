"""Output sinks: stored tables, and text file exports for users and downstream systems."""
