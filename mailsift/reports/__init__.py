"""Read-only reports on mail and rule effectiveness."""
