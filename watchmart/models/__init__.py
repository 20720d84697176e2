"""Business logic that transforms bronze tables into cleaned logs, per-user summaries and the three marts."""
