"""DataFrame building blocks: cleaning, dimension joins, batch numbering, claims, upserts."""
