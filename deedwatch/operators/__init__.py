"""DataFrame transformations: general-purpose operators and sync rules."""
