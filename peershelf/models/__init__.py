"""Statistical models, fitted for all stores or groups at once."""
