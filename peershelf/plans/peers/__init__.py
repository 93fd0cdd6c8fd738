"""Similar stores."""
