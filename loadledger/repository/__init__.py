"""The metric repository: one wide, sparse table of all results, and the dashboard queries over it."""
