"""End-to-end reports: the status board, the step report and the digest."""
