"""DataFrame operators: listings, ingest bookkeeping, documents, facts,
cleaning, reports, similarity, graphs and models."""
