"""DataFrame-to-DataFrame operators of the profile models."""
