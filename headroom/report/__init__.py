"""The opportunity report (one wide row per recommendation) and the dashboard pages built on it."""
