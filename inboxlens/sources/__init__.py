"""Reading the raw extracts and storing results."""
