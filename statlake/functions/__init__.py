"""Column-level helpers: seeded draws, text normalisation, distributions."""
