"""Table sources and targets. Nothing in this package deletes or overwrites a file."""
