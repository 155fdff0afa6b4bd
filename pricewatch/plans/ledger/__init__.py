"""Jobs that parse printed general ledgers into tables and run accounting checks on them."""
