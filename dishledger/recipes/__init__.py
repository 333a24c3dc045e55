"""Short example jobs, each demonstrating one library component. Use them as templates for your own jobs."""
