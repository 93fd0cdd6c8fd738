"""Label generation and the training and scoring tables."""
