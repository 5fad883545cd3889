"""Input tables, task requests, stored result tables and the shared scratch space."""
