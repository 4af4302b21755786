"""Issues and merge requests, whose history is only recorded in the text of their notes."""
