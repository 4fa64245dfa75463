"""DataFrame-to-DataFrame operators over responses, batches and the stored table."""
