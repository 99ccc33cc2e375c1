"""Revenue reports and dashboard tables."""
