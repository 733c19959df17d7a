"""Access to shared storage: small files, scratch space and versioned tables."""
