"""Purchase matrix and collaborative filtering jobs."""
