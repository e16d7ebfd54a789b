"""Business logic as DataFrame transformations; `jobs` persists the results."""
