"""Table maintenance after the initial load: late-arriving data, corrections, reloads, repairs and history."""
