"""The warehouse's logical model as lazy DataFrame plans. Nothing in this package writes a table."""
