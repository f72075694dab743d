"""DataFrame building blocks: conforming, cleaning, counts, contracts, ids, components."""
