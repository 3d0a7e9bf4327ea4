"""Complete jobs that read their inputs, write their outputs and log a summary."""
