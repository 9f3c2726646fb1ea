"""Output storage: the warehouse directory and shared scratch space."""
