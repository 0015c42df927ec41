"""DataFrame transformations. Every key includes the course."""
