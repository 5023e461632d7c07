"""Plans: model builds, daily and catch-up loads, incremental runs, and the
named jobs that run them over a data folder."""
