"""Jobs that write data: staging, the warehouse load, merges and maintenance."""
