"""End-to-end pipelines that orchestrate the library's jobs, and the CLI that runs them."""
