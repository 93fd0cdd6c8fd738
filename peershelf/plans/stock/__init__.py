"""Stock movements, carry rates and sell-through."""
