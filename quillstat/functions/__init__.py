"""Column functions: distribution tails and quantiles, seeded hashing."""
