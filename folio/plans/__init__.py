"""Jobs that build and write warehouse tables."""
