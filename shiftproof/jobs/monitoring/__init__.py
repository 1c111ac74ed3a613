"""Log-based monitoring jobs for migrations."""
