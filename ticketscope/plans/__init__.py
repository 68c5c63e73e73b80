"""Reports over the support tables, each a function from the table bundle to a lazy DataFrame."""
