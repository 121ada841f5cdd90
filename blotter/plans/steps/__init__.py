"""Apply individual operators to full tables to inspect a pipeline step in isolation."""
