"""Named jobs: each reads the forum tables from a folder, runs operators and returns a DataFrame."""
