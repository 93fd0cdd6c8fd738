"""Store sales predictions based on peer stores."""
