"""Platform health monitoring: feed deliveries, job runs and data drift."""
