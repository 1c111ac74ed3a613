"""Jobs that replay recorded tables through the streaming loads and monitors."""
