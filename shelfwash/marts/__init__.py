"""The star schema of books, readers and ratings, and the reports built on it."""
