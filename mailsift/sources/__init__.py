"""Data sources: landed tables, IMAP servers, .eml folders, rule files and previous run outputs."""
