"""DataFrame operators over the match table: team rows, windows, ratings, splits."""
