"""End-to-end jobs: sheet refreshes, the metric runner, backfills and configured runs."""
