"""DataFrame-to-DataFrame operators of the warehouse: cleaning, loading, marts and checks."""
