"""Count, search, filter and concatenate the lines of plain text files."""
