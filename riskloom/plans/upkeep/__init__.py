"""Store maintenance: refreshes, running tasks by code, restatements and restartable loads."""
