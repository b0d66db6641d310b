"""Sources: registry tables, landed dump files and their parsing."""
